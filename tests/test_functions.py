"""Column helpers on small hand-made rows, including NULLs and malformed values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stonefly.functions import collections, dates, text


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")


def column(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_mask_phone(spark):
    # made-up phone numbers
    df = one_col(spark, ["+91 9876543210", "+1 5551234", "+919876543210", "+44 123", None, "9876543210"])
    assert column(df, text.mask_phone("v")) == ["+91******3210", "+1***1234", None, None, None, None]


def test_email_names(spark):
    df = one_col(spark, ["ann.lee@shop.test", "ANN.LEE@SHOP.TEST", "annlee@shop.test", "ann.lee", None, "a.b.c@x"])
    first, last = text.email_names("v")
    got = [tuple(r) for r in df.orderBy("i").select(first, last).collect()]
    assert got == [("ann", "lee"), ("ANN", "LEE"), (None, None), (None, None), (None, None), ("a", "b")]


def test_phone_country(spark):
    df = one_col(spark, ["+91 9876543210", "+449876543210", "+999 123", "9876543210", None, "+1 555-1234"])
    dial, country, local = text.phone_country("v")
    got = [tuple(r) for r in df.orderBy("i").select(dial, country, local).collect()]
    assert got == [
        ("+91", "India", "9876543210"),
        ("+44", "United Kingdom", "9876543210"),
        ("+999", None, "123"),
        (None, None, None),
        (None, None, None),
        ("+1", "United States", "5551234"),
    ]


def test_title_case_and_letter_profile(spark):
    df = one_col(spark, ["  aNN leE ", "Zoë", None, ""])
    assert column(df, text.title_case("v")) == ["Ann Lee", "Zoë", None, ""]
    prof = text.letter_profile("v")
    got = [tuple(r) for r in df.orderBy("i").select(*prof.values()).collect()]
    # ë is not an ASCII letter, so it counts as neither vowel nor consonant
    assert got == [(3, 3, 6, 4), (1, 1, 2, 0), (None, None, None, None), (0, 0, 0, 0)]


def test_split_parts(spark):
    df = one_col(spark, ["2024|05|17", "2024|05", "a.b", None])
    parts = text.split_parts("v", "|", 3)
    got = [tuple(r) for r in df.orderBy("i").select(*parts).collect()]
    assert got == [("2024", "05", "17"), ("2024", "05", None), ("a.b", None, None), (None, None, None)]


def test_parse_dates_tries_formats_in_order(spark):
    df = one_col(spark, ["2024-02-29", "29-02-2024", " 2023-12-01 ", "2023-02-30", "junk", None])
    assert column(df, dates.parse_dates("v")) == [
        dt.date(2024, 2, 29), dt.date(2024, 2, 29), dt.date(2023, 12, 1), None, None, None,
    ]


def test_date_parts_iso_week(spark):
    df = one_col(spark, [dt.date(2021, 1, 3), dt.date(2024, 12, 30)], "date")
    parts = dates.date_parts("v")
    got = [tuple(r) for r in df.orderBy("i").select(*parts.values()).collect()]
    # 2021-01-03 is a Sunday in ISO week 53 of 2020; 2024-12-30 a Monday in week 1 of 2025
    assert got == [(2021, 1, 3, 53, "202101", 7), (2024, 12, 30, 1, "202412", 1)]


def test_epoch_round_trip(spark):
    df = one_col(spark, [dt.datetime(1970, 1, 1, 0, 0, 1, 500000), dt.datetime(1969, 12, 31, 23, 59, 59, 500000),
                         dt.datetime(2024, 3, 1, 12, 0, 0), None], "timestamp_ntz")
    secs = column(df, dates.to_epoch_seconds("v"))
    assert secs == [1, -1, 1709294400, None]
    back = column(df.withColumn("s", dates.to_epoch_seconds("v")), dates.from_epoch_seconds("s"))
    assert back == ["1970-01-01 00:00:01", "1969-12-31 23:59:59", "2024-03-01 12:00:00", None]


def test_array_helpers(spark):
    df = spark.createDataFrame(
        [(1, [3, 1, 2, 1]), (2, []), (3, None)], "i int, v array<int>"
    ).withColumn("w", F.transform("v", lambda x: x * 10))
    sel = collections.array_select("v", 0, 1)
    got = [tuple(r) for r in df.orderBy("i").select(*sel.values()).collect()]
    assert got == [(3, [3, 2], 4), (None, [], 0), (None, None, 0)]
    summ = collections.array_summary("v", "w", probe=1)
    got = [tuple(r) for r in df.orderBy("i").select(*summ.values()).collect()]
    assert got[0] == (7, 1, 3, True, [2, 4], [90, 10, 40, 10])
    assert got[1] == (0, None, None, True, [], [])
    arr = collections.array_arrange("v")
    got = [tuple(r) for r in df.orderBy("i").select(*arr.values()).collect()]
    assert got[0] == ([1, 1, 2, 3], [1, 2, 1, 3], [3, 1], [1, 2, 1, 3], [3, 1, 2])
    assert got[1] == ([], [], [], [], [])


def test_struct_and_map_helpers(spark):
    df = spark.createDataFrame([(1, "a@x", None), (2, None, None)], "i int, e string, p string")
    s = collections.present_struct(email=F.col("e"), phone=F.col("p"))
    assert [r[0] is None for r in df.orderBy("i").select(s).collect()] == [False, True]
    tv = collections.tagged_values({"email": "e", "phone": "p"})
    assert [len(r[0]) for r in df.orderBy("i").select(tv).collect()] == [1, 0]
    m = collections.columns_to_map({"email": "e", "phone": "p"})
    assert df.orderBy("i").select(m).first()[0] == {"email": "a@x", "phone": None}
    js = collections.to_json_keep_nulls(F.struct("e", "p"))
    assert df.orderBy("i").select(js).first()[0] == '{"e":"a@x","p":null}'


def test_normalize_text_steps(spark):
    df = one_col(spark, ["  red-wool_SCARF  ", "ÉCLAIR   box", None])
    steps = ["trim", "squeeze", ("translate", "-_", "  "), "title"]
    assert column(df, text.normalize_text("v", steps)) == ["Red Wool Scarf", "Éclair Box", None]
    assert column(df, text.normalize_text("v", ["upper", ("replace", "BOX", "CRATE")])) == [
        "  RED-WOOL_SCARF  ", "ÉCLAIR   CRATE", None,
    ]


def test_date_arithmetic_clamps_month_end(spark):
    df = one_col(spark, [dt.date(2024, 1, 31), dt.date(2023, 12, 31), None], "date")
    d = dates.date_arithmetic("v", 30, 1, until=F.lit(dt.date(2024, 3, 1)))
    got = [tuple(r) for r in df.orderBy("i").select(*d.values()).collect()]
    assert got == [
        (dt.date(2024, 3, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 29), 30),
        (dt.date(2024, 1, 30), dt.date(2023, 12, 1), dt.date(2024, 1, 31), 61),
        (None, None, None, None),
    ]


def test_date_truncate_units(spark):
    df = one_col(spark, [dt.datetime(2024, 5, 16, 13, 45, 10)], "timestamp_ntz")
    got = df.select(
        dates.date_truncate("v", "month"), dates.date_truncate("v", "quarter"),
        dates.date_truncate("v", "week"), dates.date_truncate("v", "hour"),
    ).first()
    assert tuple(got) == (dt.date(2024, 5, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 13), dt.datetime(2024, 5, 16, 13))
