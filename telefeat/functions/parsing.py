"""Typed parsing of raw feed text, reporting why a field fails.

A field is first trimmed of outer white space (empty counts as NULL), then cast, then checked.
The problem codes are ``missing`` for a required field that is NULL or empty after trimming,
``invalid`` for text that does not parse, and ``out_of_range`` for a number that parses but does
not fit its type or text that is too long. The work is spread over a few projections so that each generated expression
stays small and every intermediate value is computed once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

# Outer white space of a raw field, Unicode-aware.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
BOOLEAN_TEXT = r"(?i)^(t|f|true|false)$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"


def clean_text(raw: Column) -> Column:
    """Trimmed text, NULL when empty."""
    t = F.regexp_replace(raw, _OUTER_SPACE, "")
    return F.when(t != "", t)


@dataclass(frozen=True)
class FieldType:
    """How one text field becomes a typed value: a text pattern, a cast and a range."""

    pattern: str
    cast: str
    # Largest absolute value allowed after rounding, for decimals.
    limit: str | None = None
    # Decimal places to round to (half away from zero) before the range test.
    scale: int | None = None
    # A real value is required of the cast (dates and times: month 13 does not parse).
    cast_must_succeed_to_parse: bool = False
    # Text that stays as it is: not trimmed, and empty text is a value.
    verbatim: bool = False
    # Most characters allowed, for text.
    longest: int | None = None

    def wide(self, t: Column) -> Column:
        if self.scale is not None:
            # One digit behind the last kept one decides; a cast of more digits would round twice.
            decisive = F.regexp_replace(t, rf"(\.\d{{{self.scale + 1}}})\d+", "$1")
            return F.round(decisive.try_cast("decimal(38,18)"), self.scale)
        return t.try_cast(self.cast)


BIGINT_FIELD = FieldType(INTEGER_TEXT, "bigint")
INT_FIELD = FieldType(INTEGER_TEXT, "int")
BOOLEAN_FIELD = FieldType(BOOLEAN_TEXT, "boolean")
DATE_FIELD = FieldType(DATE_TEXT, "date", cast_must_succeed_to_parse=True)
TIMESTAMP_FIELD = FieldType(TIMESTAMP_TEXT, "timestamp_ntz", cast_must_succeed_to_parse=True)


def decimal_field(precision: int, scale: int) -> FieldType:
    limit = "9" * (precision - scale) + "." + "9" * scale
    return FieldType(DECIMAL_TEXT, f"decimal({precision},{scale})", limit=limit, scale=scale)


def text_field(longest: int | None = None) -> FieldType:
    return FieldType("", "string", verbatim=True, longest=longest)


def field_type(dtype: DataType, longest: int | None = None) -> FieldType:
    """How text becomes a value of a declared column type."""
    if isinstance(dtype, DecimalType):
        return decimal_field(dtype.precision, dtype.scale)
    if isinstance(dtype, StringType):
        return text_field(longest)
    return {"bigint": BIGINT_FIELD, "int": INT_FIELD, "boolean": BOOLEAN_FIELD, "date": DATE_FIELD, "timestamp_ntz": TIMESTAMP_FIELD}[dtype.simpleString()]


@dataclass(frozen=True)
class Field:
    name: str
    kind: FieldType
    required: bool = False


def parse_fields(df: DataFrame, fields: Sequence[Field], keep: Sequence[str]) -> DataFrame:
    """Typed values of the fields plus, per field, ``_p_<name>`` holding its problem or NULL."""
    trimmed = df.select(
        *keep, *[F.col(f.name).alias(f"_raw_{f.name}") for f in fields],
        *[(F.col(f.name) if f.kind.verbatim else clean_text(F.col(f.name))).alias(f"_t_{f.name}") for f in fields],
    )
    widened = trimmed.select(
        "*", *[f.kind.wide(F.col(f"_t_{f.name}")).alias(f"_w_{f.name}") for f in fields]
    )
    checks = []
    for f in fields:
        t, w = F.col(f"_t_{f.name}"), F.col(f"_w_{f.name}")
        shaped = t.rlike(f.kind.pattern)
        if f.kind.cast_must_succeed_to_parse:
            shaped = shaped & w.isNotNull()
        fits = w.isNotNull()
        if f.kind.limit is not None:
            fits = fits & (F.abs(w) <= F.lit(f.kind.limit).cast(f.kind.cast))
        if f.kind.longest is not None:
            fits = fits & (F.length(w) <= f.kind.longest)
        problem = (
            F.when(t.isNull(), F.lit("missing") if f.required else F.lit(None).cast("string"))
            .when(~shaped, F.lit("invalid"))
            .when(~fits, F.lit("out_of_range"))
        )
        checks.append(problem.alias(f"_p_{f.name}"))
    checked = widened.select("*", *checks)
    return checked.select(
        *keep,
        *[F.col(f"_raw_{f.name}") for f in fields],
        *[F.col(f"_p_{f.name}") for f in fields],
        *[
            F.when(F.col(f"_p_{f.name}").isNull(), F.col(f"_w_{f.name}").cast(f.kind.cast)).alias(f.name)
            for f in fields
        ],
    )


def first_problem(fields: Sequence[Field]) -> tuple[Column, Column, Column]:
    """(column_name, problem, raw_value) of the first failing field, NULLs when none fails."""
    name = F.lit(None).cast("string")
    problem = F.lit(None).cast("string")
    raw = F.lit(None).cast("string")
    for f in reversed(fields):
        p = F.col(f"_p_{f.name}")
        name = F.when(p.isNotNull(), F.lit(f.name)).otherwise(name)
        problem = F.when(p.isNotNull(), p).otherwise(problem)
        raw = F.when(p.isNotNull(), F.col(f"_raw_{f.name}")).otherwise(raw)
    return name, problem, raw
