"""Scalar column expressions used by the export and the ledger.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# ISO-8601 cursor text: a date, or a date and time with an optional fraction.
ISO_CURSOR_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$"


def negate_flag(col: Column) -> Column:
    """Logical NOT with NULL staying NULL (three-valued)."""
    return ~col


def boolean_text(col: Column) -> Column:
    """'True' / 'False', and '0' where NULL: how a zero-filled flag is exported."""
    return F.when(col.isNull(), F.lit("0")).when(col, F.lit("True")).otherwise(F.lit("False"))


def zero_of(dtype) -> Column:
    if isinstance(dtype, StringType):
        return F.lit("0")
    if isinstance(dtype, (NumericType, DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, BooleanType):
        return F.lit(False)
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.lit("1970-01-01 00:00:00").cast(dtype)
    if isinstance(dtype, DateType):
        return F.lit("1970-01-01").cast(dtype)
    raise TypeError(f"no zero for {dtype}")


def fill_zero(df: DataFrame, booleans: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace every NULL with zero, whatever the column type, in one projection.

    Numbers get a typed 0 (decimals keep their scale), strings the text "0". With
    ``booleans="text"`` flags become "True", "False" or "0"; with ``"typed"`` a NULL flag is false.
    Columns named in ``keep`` pass through untouched.
    """
    if booleans not in ("text", "typed"):
        raise ValueError("booleans must be 'text' or 'typed'")
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in keep:
            cols.append(c)
        elif isinstance(f.dataType, BooleanType) and booleans == "text":
            cols.append(boolean_text(c).alias(f.name))
        else:
            cols.append(F.coalesce(c, zero_of(f.dataType)).alias(f.name))
    return df.select(*cols)


def parse_cursor(col: Column) -> Column:
    """ISO-8601 cursor text as timestamp_ntz; a date alone is midnight; anything else is NULL."""
    return F.when(col.rlike(ISO_CURSOR_PATTERN), col.try_cast("timestamp_ntz"))


def format_iso(col: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss, with .ffffff only when the microseconds are not zero."""
    base = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(col, "SSSSSS")
    return F.when(col.isNull(), F.lit(None).cast("string")).when(
        micros == "000000", base
    ).otherwise(F.concat(base, F.lit("."), micros))


def cursor_literal(text: str) -> Column:
    """A zone-free timestamp literal from ISO text (never a Python datetime, which has a zone)."""
    return F.lit(text).cast("timestamp_ntz")
