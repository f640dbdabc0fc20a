"""Scalar column expressions shared by the trip jobs.

Every function returns a native ``Column`` so it stays inside whole-stage
codegen; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written in place of a NULL part when a surrogate key is hashed, so that
# (1, NULL) and (NULL, 1) give different keys.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Vendor codes of the trip feeds and their published names.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

_MICROS_PER_MINUTE = 60_000_000
_EPOCH_NTZ = "1970-01-01 00:00:00"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case MD5 hex of the parts as text joined by '-'.

    A NULL part is written as a fixed sentinel. Timestamps print as
    ``yyyy-MM-dd HH:mm:ss`` with a fraction only when it is non-zero.
    """
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 of a zone-less timestamp.

    Computed as a plain difference of wall-clock times, so the session
    time zone never enters.
    """
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), col_of(ts))


def _minute_index(ts: str | Column) -> Column:
    micros = epoch_micros(ts)
    return (micros - F.pmod(micros, F.lit(_MICROS_PER_MINUTE))) / F.lit(_MICROS_PER_MINUTE)


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` as bigint.

    10:00:59 to 10:01:01 is 1; a dropoff before the pickup gives a negative
    number; NULL when either end is NULL.
    """
    return (_minute_index(end) - _minute_index(start)).cast("bigint")


def vendor_name(c: str | Column) -> Column:
    """Published vendor name for a code; any other code is NULL."""
    c = col_of(c)
    expr = None
    for code, name in VENDOR_NAMES.items():
        expr = F.when(c == code, F.lit(name)) if expr is None else expr.when(c == code, F.lit(name))
    return expr


def lenient_int(c: str | Column) -> Column:
    """Text or number to int, never failing.

    Blanks are trimmed; text that reads as a number is rounded half away
    from zero ('1.0' and ' 1' give 1); '' or 'NA' give NULL.
    """
    as_text = F.trim(col_of(c).cast("string"))
    return F.round(as_text.try_cast("decimal(38,10)")).try_cast("int")


def lenient_bigint(c: str | Column) -> Column:
    as_text = F.trim(col_of(c).cast("string"))
    return F.round(as_text.try_cast("decimal(38,10)")).try_cast("bigint")


def safe_cast(c: str | Column, to: str) -> Column:
    """NULL where the value does not convert."""
    return col_of(c).try_cast(to)


def strict_cast(c: str | Column, to: str) -> Column:
    """Cast that fails the job on a value that does not convert (ANSI)."""
    return col_of(c).cast(to)


def rounded_int(c: str | Column) -> Column:
    """A floating-point count rounded half away from zero to int (strict)."""
    return F.round(col_of(c)).cast("int")


def money(c: str | Column) -> Column:
    """Money or distance as decimal(18,3), rounded to 3 places (strict)."""
    return col_of(c).cast("decimal(18,3)")


def fill_default(c: str | Column, value) -> Column:
    return F.coalesce(col_of(c), F.lit(value))


def month_start(c: str | Column) -> Column:
    """First day of the month as a date."""
    return F.trunc(F.to_date(col_of(c)), "month")


def calendar_date(c: str | Column) -> Column:
    return F.to_date(col_of(c))


def year_month_parts(c: str | Column) -> tuple[Column, Column]:
    return F.year(col_of(c)), F.month(col_of(c))


def file_period(c: str | Column, grain: str = "month") -> Column:
    """Year-month (``YYYY-MM``) or year (``YYYY``) written in a file name.

    Takes the first ``YYYY-MM`` in the name, so it works for ``.csv``,
    ``.csv.gz`` and ``.parquet`` alike. NULL when the name holds none.
    """
    ym = F.nullif(F.regexp_extract(col_of(c), r"(\d{4}-\d{2})", 1), F.lit(""))
    if grain == "month":
        return ym
    if grain == "year":
        return F.substring(ym, 1, 4)
    raise ValueError(f"unknown grain {grain!r}; expected 'month' or 'year'")


def parse_timestamp(c: str | Column, fmt: str | None = None) -> Column:
    """Text to a zone-less timestamp; strict under ANSI mode."""
    c = col_of(c)
    return F.to_timestamp_ntz(c, F.lit(fmt)) if fmt else F.to_timestamp_ntz(c)


def truncate_to_second(c: str | Column) -> Column:
    """Drop any fraction of a second from a zone-less timestamp."""
    micros = epoch_micros(c)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(1_000_000)), col_of(c))


def iso_seconds(c: str | Column) -> Column:
    """ISO text at second precision, whatever the session's time zone."""
    text = col_of(c).cast("timestamp_ntz").cast("string")
    return F.replace(F.substring(text, 1, 19), F.lit(" "), F.lit("T"))


def month_label(year: str | Column, month: str | Column) -> Column:
    """Zero-padded ``YYYY-MM``."""
    return F.format_string("%04d-%02d", col_of(year), col_of(month))


def pickup_month_label(c: str | Column) -> Column:
    return F.date_format(col_of(c), "yyyy-MM")
