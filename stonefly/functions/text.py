"""String helpers: contact masking, e-mail and phone parsing, name clean-up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stonefly.functions.util import as_col

# Dialling code to country name, as used by the contact jobs.
DIAL_CODES: dict[str, str] = {
    "+91": "India",
    "+1": "United States",
    "+44": "United Kingdom",
    "+61": "Australia",
    "+65": "Singapore",
    "+81": "Japan",
    "+49": "Germany",
}

_PHONE_FORM = r"^(\+[0-9]+) ([0-9]+)$"


def mask_phone(phone: Column | str, keep: int = 4) -> Column:
    """``+CC NNNNNNNNNN`` becomes ``+CC******NNNN``: one star per hidden digit.

    Only phones of the form '+' digits, one space, digits qualify, and the second
    part must be longer than ``keep`` digits; anything else gives NULL.
    """
    p = as_col(phone)
    code = F.regexp_extract(p, _PHONE_FORM, 1)
    local = F.regexp_extract(p, _PHONE_FORM, 2)
    masked = F.concat(code, F.repeat(F.lit("*"), F.length(local) - keep), F.substring(local, -keep, keep))
    return F.when(p.rlike(_PHONE_FORM) & (F.length(local) > keep), masked)


def email_names(email: Column | str) -> tuple[Column, Column]:
    """(first, last) from ``first.last@host``; both NULL unless the local part has a dot."""
    e = as_col(email)
    local = F.substring_index(e, "@", 1)
    ok = (F.instr(e, "@") > 0) & (F.instr(local, ".") > 0)
    first = F.when(ok, F.substring_index(local, ".", 1))
    last = F.when(ok, F.substring_index(F.substring_index(local, ".", 2), ".", -1))
    return first, last


def phone_country(phone: Column | str, mapping: Mapping[str, str] = DIAL_CODES) -> tuple[Column, Column, Column]:
    """(dial_code, country, local_number) through a literal dictionary, no join or UDF.

    The code is the text before the first space; a phone without a space takes
    the longest dictionary code it starts with. A phone without a leading '+'
    has no code.
    """
    p = as_col(phone)
    has_space = F.instr(p, " ") > 0
    longest = None
    for code in sorted(mapping, key=len, reverse=True):
        cond = p.startswith(code)
        longest = F.when(cond, F.lit(code)) if longest is None else longest.when(cond, F.lit(code))
    dial = F.when(~p.startswith("+"), F.lit(None).cast("string")).when(has_space, F.substring_index(p, " ", 1))
    dial = dial.otherwise(longest)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    country = F.try_element_at(lookup, dial)
    rest = F.substr(p, F.length(dial) + F.lit(1))
    local = F.when(dial.isNotNull(), F.regexp_replace(rest, "[^0-9]", ""))
    return dial, country, local


def title_case(col: Column | str) -> Column:
    """Trim, then upper-case the first letter of each word and lower-case the rest."""
    return F.initcap(F.trim(as_col(col)))


def letter_profile(col: Column | str) -> dict[str, Column]:
    """Counts of ASCII vowels, consonants, letters and spaces; NULL text gives NULL counts."""
    c = as_col(col)
    vowels = F.regexp_count(c, F.lit("[aeiouAEIOU]"))
    consonants = F.regexp_count(c, F.lit("[b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z]"))
    spaces = F.regexp_count(c, F.lit(" "))
    return {
        "vowels": vowels.cast("int"),
        "consonants": consonants.cast("int"),
        "letters": (vowels + consonants).cast("int"),
        "spaces": spaces.cast("int"),
    }


def split_parts(col: Column | str, sep: str, n: int) -> list[Column]:
    """The first ``n`` parts of ``col`` split on literal ``sep``; NULL where absent."""
    parts = F.split(as_col(col), _regex_quote(sep), -1)
    return [F.get(parts, i) for i in range(n)]


def digits_to_int(col: Column) -> Column:
    """An all-digit text as int, else NULL."""
    return F.when(col.rlike("^[0-9]+$"), col.try_cast("int"))


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)


def normalize_text(col: Column | str, steps: Sequence[str | tuple[str, str, str]]) -> Column:
    """Apply clean-up steps in order.

    Named steps: ``trim``, ``lower``, ``upper``, ``title`` (first letter of each
    word upper, the rest lower) and ``squeeze`` (runs of white space become one
    space). A tuple ``("translate", chars, replacements)`` maps characters one
    to one, dropping those without a replacement; ``("replace", find, repl)``
    replaces literal text.
    """
    c = as_col(col)
    named = {
        "trim": F.trim, "lower": F.lower, "upper": F.upper, "title": F.initcap,
        "squeeze": lambda x: F.regexp_replace(x, r"\s+", " "),
    }
    for step in steps:
        if isinstance(step, str):
            c = named[step](c)
        elif step[0] == "translate":
            c = F.translate(c, step[1], step[2])
        elif step[0] == "replace":
            c = F.replace(c, F.lit(step[1]), F.lit(step[2]))
        else:
            raise ValueError(f"unknown step {step!r}")
    return c
