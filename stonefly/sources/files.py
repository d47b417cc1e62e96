"""File scans and sinks: CSV in its variants, text, JSON, inventories and conversions."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DataType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

# Registry type names and the Spark types they stand for; '' means string.
REGISTRY_TYPES: dict[str, DataType] = {
    "": StringType(), "string": StringType(), "varchar": StringType(), "text": StringType(),
    "integer": IntegerType(), "int": IntegerType(), "bigint": LongType(), "long": LongType(),
    "float": DoubleType(), "double": DoubleType(), "boolean": BooleanType(), "bool": BooleanType(),
    "date": DateType(), "timestamp": TimestampType(),
}

Registry = Mapping[str, Sequence[Mapping[str, object]]]


def _basename(path_col):
    return F.element_at(F.split(path_col, "/"), -1)


# --- CSV scans ---------------------------------------------------------------

def csv_scan_typed(spark: SparkSession, path: str, schema: StructType | str, header: bool = False, **options) -> DataFrame:
    """Delimited text under a declared schema; columns are matched by position."""
    return spark.read.schema(schema).options(header=header, **options).csv(path)


def csv_scan_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Infer column types from the data (costs an extra pass over the files)."""
    return spark.read.options(header=header, inferSchema=True).csv(path)


def registry_schema(registry: Registry, table: str, typed: bool = False) -> StructType:
    """Schema of ``table`` from a registry ``{table: [{column_name, data_type, column_position}]}``.

    Names come in ``column_position`` order. Without ``typed`` every column is a
    string; with it an empty type means string and an unknown type is an error.
    """
    if table not in registry:
        raise KeyError(f"table {table!r} has no registry entry")
    cols = sorted(registry[table], key=lambda c: int(c["column_position"]))
    fields = []
    for c in cols:
        name = str(c["column_name"])
        if typed:
            t = str(c.get("data_type") or "").strip().lower()
            if t not in REGISTRY_TYPES:
                raise ValueError(f"unknown type {t!r} for {table}.{name}")
            fields.append(StructField(name, REGISTRY_TYPES[t]))
        else:
            fields.append(StructField(name, StringType()))
    return StructType(fields)


def csv_scan_registry(spark: SparkSession, path: str, registry: Registry, table: str, typed: bool = False,
                      header: bool = False, **options) -> DataFrame:
    """Headerless files named by the registry entry of ``table`` (looked up by name).

    A doubled quote stands for a quote, and quoted values may hold line breaks;
    ``options`` are passed to the reader.
    """
    return csv_scan_typed(spark, path, registry_schema(registry, table, typed), header=header,
                          **{"escape": '"', "multiLine": True} | options)


def csv_scan_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | str | None = None,
                       header: bool = False) -> DataFrame:
    """A multi-character or tab separator."""
    reader = spark.read.options(sep=sep, header=header)
    return (reader.schema(schema) if schema is not None else reader).csv(path)


def csv_clean_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read with a header and trim the header names (a byte-order mark is dropped by the reader)."""
    df = spark.read.options(header=True).csv(path)
    return df.toDF(*[c.replace("﻿", "").strip() for c in df.columns])


def csv_quarantine(spark: SparkSession, path: str, schema: StructType, corrupt: str = "corrupt_record") -> DataFrame:
    """Parse permissively; a malformed line (wrong field count or a value that does not
    parse) keeps its raw text in ``corrupt`` and NULL in every other column."""
    full = StructType(list(schema.fields) + [StructField(corrupt, StringType())])
    df = spark.read.schema(full).options(mode="PERMISSIVE", columnNameOfCorruptRecord=corrupt).csv(path)
    bad = F.col(corrupt).isNotNull()
    return df.select(*[F.when(~bad, F.col(f.name)).alias(f.name) for f in schema.fields], F.col(corrupt))


def csv_quarantine_load(spark: SparkSession, path: str, schema: StructType, target: str, quarantine: str,
                        staging: str, corrupt: str = "corrupt_record") -> DataFrame:
    """Load good rows to ``target`` and raw malformed lines to ``quarantine``.

    The full parse is written once to ``staging`` first, so both outputs come
    from the same parse (the reader may skip parsing for narrow projections).
    """
    csv_quarantine(spark, path, schema, corrupt).write.mode("errorifexists").parquet(staging)
    parsed = spark.read.parquet(staging)
    parsed.filter(F.col(corrupt).isNull()).drop(corrupt).write.mode("errorifexists").parquet(target)
    parsed.filter(F.col(corrupt).isNotNull()).select(corrupt).write.mode("errorifexists").parquet(quarantine)
    return parsed


def csv_strict(spark: SparkSession, path: str, schema: StructType, mode: str = "drop") -> DataFrame:
    """Drop malformed lines (``drop``) or fail on the first (``fail``)."""
    spark_mode = {"drop": "DROPMALFORMED", "fail": "FAILFAST"}[mode]
    return spark.read.schema(schema).options(mode=spark_mode).csv(path)


def csv_strict_load(spark: SparkSession, path: str, schema: StructType, target: str, mode: str = "drop") -> DataFrame:
    """Write the strictly parsed rows to ``target``; in fail mode a malformed line raises
    before anything is written there, because the full parse lands in a staging folder first."""
    staging = f"{target.rstrip('/')}__staging_{uuid.uuid4().hex[:8]}"
    csv_strict(spark, path, schema, mode).write.mode("errorifexists").parquet(staging)
    spark.read.parquet(staging).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def sql_on_files(spark: SparkSession, path: str, sql: str, view: str = "files", fmt: str = "csv",
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Run ``sql`` against files in place through a file-backed temporary view named ``view``."""
    opts = {"path": path, **(options or {})}
    rendered = ", ".join(f"{k} '{v}'" for k, v in opts.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view}` USING {fmt} OPTIONS ({rendered})")
    return spark.sql(sql)


# --- other scans --------------------------------------------------------------

def text_scan(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """One row per line, or per file with ``whole``."""
    return spark.read.text(path, wholetext=whole)


def json_scan(spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = False) -> DataFrame:
    reader = spark.read.option("multiLine", multiline)
    return (reader.schema(schema) if schema is not None else reader).json(path)


def file_inventory(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """One row per file under ``root`` matching ``pattern``, at any depth: parent folder
    as table name, file stem, data rows (header excluded) and header field count."""
    opts = {"recursiveFileLookup": "true", "pathGlobFilter": pattern}
    files = spark.read.format("binaryFile").options(**opts).load(root).select("path", F.col("_metadata.file_path").alias("file_path"))
    rows = (
        spark.read.schema("c0 string").options(multiLine=True, header=False, mode="PERMISSIVE", **opts).csv(root)
        .groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("__lines"))
    )
    lines = spark.read.options(**opts).text(root).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("__start"), F.monotonically_increasing_id().alias("__seq"),
    )
    heads = lines.filter(F.col("__start") == 0).groupBy("file_path").agg(F.min_by("value", "__seq").alias("__header"))
    fields = F.regexp_count(F.col("__header"), F.lit(r',(?=(?:[^"]*"[^"]*")*[^"]*$)')) + 1
    out = files.join(rows, "file_path", "left").join(heads, "file_path", "left")
    parts = F.split(F.col("path"), "/")
    return out.select(
        F.element_at(parts, -2).alias("table_name"),
        F.regexp_extract(F.element_at(parts, -1), r"^(.+?)(\.[^.]*)?$", 1).alias("file_stem"),
        F.greatest(F.coalesce(F.col("__lines"), F.lit(0)) - 1, F.lit(0)).cast("bigint").alias("row_count"),
        F.when(F.col("__header").isNotNull(), fields).otherwise(0).cast("int").alias("column_count"),
    )


# --- sinks --------------------------------------------------------------------

def parquet_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Overwrite Parquet at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


_CSV_WRITE = {
    "header": "true", "escape": '"', "quote": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# The writer leaves a NULL as an empty field and writes an empty string as "".
# The reader's default NULL text is also "", which would turn both into NULL;
# a NUL character as the NULL text keeps them apart (only the text made of one
# NUL character alone would read back as NULL).
_CSV_READ = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true", "nullValue": "\u0000"}


def csv_sink(df: DataFrame, path: str) -> None:
    """CSV with a header and no index; quotes inside values are doubled, values with
    separators, quotes or line breaks are quoted, and padding is kept."""
    df.write.mode("errorifexists").options(**_CSV_WRITE).csv(path)


def csv_read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``csv_sink`` under ``schema``; NULL and empty text stay distinct."""
    return spark.read.schema(schema).options(**_CSV_READ).csv(path)


def jsonl_sink(df: DataFrame, path: str) -> None:
    """One UTF-8 JSON object per line; NULL fields are written as null."""
    df.write.mode("errorifexists").options(ignoreNullFields="false", encoding="UTF-8").json(path)


def table_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root`` that hold files (one per table)."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    base = root.rstrip("/").split(":", 1)[-1] if root.startswith("file:") else root.rstrip("/")
    rest = F.substr(F.col("path"), F.instr(F.col("path"), base) + F.lit(len(base) + 1))
    names = (
        listing.filter(F.instr(rest, "/") > 0)
        .select(F.substring_index(rest, "/", 1).alias("t")).distinct().collect()
    )
    return sorted(r["t"] for r in names if not r["t"].startswith(("_", ".")))


def convert_dataset(spark: SparkSession, root: str, registry: Registry, out: str, fmt: str = "parquet",
                    typed: bool = False) -> DataFrame:
    """Convert every table folder of headerless CSV under ``root`` to ``fmt`` under ``out``.

    Folders pair with registry entries by name; a folder without an entry
    fails the job before anything is written. Each table is one distributed
    read and write without a shuffle, which also counts its rows.
    """
    folders = table_folders(spark, root)
    missing = [t for t in folders if t not in registry]
    if missing:
        raise KeyError(f"no registry entry for table folder(s): {', '.join(missing)}")
    results = []
    for t in folders:
        schema = registry_schema(registry, t, typed)
        df = csv_scan_registry(spark, f"{root.rstrip('/')}/{t}", registry, t, typed)
        written = Observation()
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(fmt).save(f"{out.rstrip('/')}/{t}")
        results.append((t, written.get["rows"], len(schema.fields)))
    return spark.createDataFrame(results, "table_name string, rows_written bigint, columns_written int")


def staging_load(spark: SparkSession, path: str, columns: Sequence[str], target: str, sep: str = "|") -> DataFrame:
    """Replace the staging table at ``target`` with every line under ``path`` as strings.

    Fields are the exact text between separators (no quote handling, no
    trimming, no conversion); an empty field becomes NULL. ``source_file`` is
    the base name of the file holding the line. Overwriting makes re-runs
    idempotent.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    opts = {"sep": sep, "header": "false", "quote": "\u0000", "escape": "\u0000", "mode": "PERMISSIVE"}
    df = spark.read.schema(schema).options(**opts).csv(path)
    df = df.withColumn("source_file", F.col("_metadata.file_name"))
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


#: Types from narrow to wide, and the text that a value of the type has.
FITTING_TYPES = (
    ("integer", r"^-?(0|[1-9][0-9]{0,9})$", "int"),
    ("bigint", r"^-?(0|[1-9][0-9]{0,18})$", "bigint"),
    ("float", r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$", "double"),
    ("date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "date"),
    ("timestamp", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$", "timestamp_ntz"),
)
#: Types whose values all fit a wider one too.
_NARROWER = {"bigint": ["integer"], "float": ["integer", "bigint"], "timestamp": ["date"]}


def fitting_types(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``, whose columns are text: the narrowest type that fits every value.

    ``data_type`` is 'string' where no type fits all values or there are none. ``likely_type`` fits
    more than half of the ``filled`` values, and ``misfits`` are those that keep the column from
    it. Surrounding spaces don't count, NULL and empty text are no values, and numbers with a plus or a
    leading zero stay text. Each value is tried until the first type fits, which tells the wider
    ones that fit as well. The values of all columns go through the same few expressions, one by
    one: code made for every column at once is too long to be compiled.
    """
    value = F.trim("value")
    # a cast that fails costs far more than one that doesn't, so long numbers aren't cast to int
    fits = lambda kind: value.try_cast("bigint").between(-1 << 31, (1 << 31) - 1) if kind == "int" else value.try_cast(kind).isNotNull()
    tried = [F.when(value.rlike(form) & fits(kind), F.lit(name)) for name, form, kind in FITTING_TYPES]
    blank = df.sparkSession.range(0, 1, 1, 1).select(*[F.lit(None).alias(c) for c in df.columns])  # so that each column is counted in an empty table, too
    values = df.union(blank).select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in df.columns]).cast("array<string>")).alias("column", "value"))
    firsts = values.select("column", F.when(value != "", F.coalesce(*tried, F.lit("string"))).alias("first"))
    rows = firsts.groupBy("column").agg(F.count("first").alias("filled"), F.array(
        *[F.count_if(F.col("first").isin(name, *_NARROWER.get(name, []))) for name, _, _ in FITTING_TYPES]).alias("fits"))
    columns = F.array(*[F.lit(c) for c in df.columns]).cast("array<string>")
    rows = rows.withColumns({"column_position": F.col("column") + 1, "column_name": columns[F.col("column")]})
    names = F.array(*[F.lit(name) for name, _, _ in FITTING_TYPES])
    most = F.array_max("fits")
    likely = F.when(2 * most > F.col("filled"), F.element_at(names, F.array_position("fits", most).cast("int")))
    narrowest = F.when((F.col("filled") > 0) & (most == F.col("filled")), likely)
    return rows.select(
        F.lit(table).alias("table_name"), "column_position", "column_name", F.coalesce(narrowest, F.lit("string")).alias("data_type"), "filled",
        F.coalesce(likely, F.lit("string")).alias("likely_type"), F.when(likely.isNotNull(), F.col("filled") - most).otherwise(0).alias("misfits"))


def schema_registry(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Find types for every table folder of CSV with a header under ``root`` and write the registry to ``out``."""
    found = [fitting_types(spark.read.options(header=True, escape='"', multiLine=True).csv(f"{root.rstrip('/')}/{name}"), name)
             for name in table_folders(spark, root)]
    reduce(DataFrame.unionByName, found).write.mode("errorifexists").json(out)
    return spark.read.schema(found[0].schema).json(out)


def load_registry(spark: SparkSession, path: str) -> Registry:
    """A registry written by ``schema_registry``, as ``convert_dataset`` takes it; it has one row per column of a table."""
    registry: dict[str, list[dict[str, object]]] = {}
    for row in spark.read.json(path).select("table_name", "column_name", "data_type", "column_position").collect():
        registry.setdefault(row["table_name"], []).append(row.asDict())
    return registry
