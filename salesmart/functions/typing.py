"""Column expressions that type export text, all evaluated inside the JVM.

Each parser returns null for text it cannot convert, so the same expression serves the
strict typed staging (which raises on such values) and the reject listing (which
reports them). Null input stays null and is never a reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import TYPED_COLUMNS

# Surrounding blanks are ignored on the seven typed columns only.
_BLANKS = " \t"

# Text forms accepted before conversion: plain integers, plain decimals (sign allowed,
# no grouping, currency, percent, exponent or NaN) and month/day/four-digit-year dates. A line
# break on either side is no blank: such values do not type.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
US_DATE_FORMAT = "M/d/yyyy"

# Order and ship dates of an export are moved this many years later.
DEFAULT_SHIFT_YEARS = 7


def _stripped(raw: Column) -> Column:
    return F.btrim(raw, F.lit(_BLANKS))


def parse_int(raw: Column) -> Column:
    """32-bit integer from integer text; null when not an integer or out of range."""
    text = _stripped(raw)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(T.IntegerType()))


def parse_decimal(raw: Column, dtype: T.DecimalType) -> Column:
    """Fixed-point value rounded half away from zero; null when it does not fit."""
    text = _stripped(raw)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))


def parse_us_date(raw: Column, shift_years: int = DEFAULT_SHIFT_YEARS) -> Column:
    """Calendar date from month/day/year text, moved `shift_years` later.

    Whole calendar years are added, so February 29 lands on February 28.
    """
    text = _stripped(raw)
    parsed = F.try_to_date(text, US_DATE_FORMAT)
    return F.when(text.rlike(US_DATE_PATTERN), F.add_months(parsed, 12 * shift_years))


def parse_column(name: str, raw: Column, shift_years: int = DEFAULT_SHIFT_YEARS) -> Column:
    """Typed value of one of the seven typed export columns."""
    dtype = TYPED_COLUMNS[name]
    if isinstance(dtype, T.IntegerType):
        return parse_int(raw)
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(raw, dtype)
    if isinstance(dtype, T.DateType):
        return parse_us_date(raw, shift_years)
    raise ValueError(f"{name} is not a typed column")


def is_reject(raw: Column, typed: Column) -> Column:
    """True where a present raw value did not convert."""
    return raw.isNotNull() & typed.isNull()


def strict(name: str, raw: Column, typed: Column, row_id: Column) -> Column:
    """The typed value, or a task failure that names the value that does not type."""
    message = F.concat(
        F.lit(f"cannot type {name} value '"),
        raw,
        F.lit("' (row_id '"),
        F.coalesce(row_id, F.lit("null")),
        F.lit("')"),
    )
    # The parsed value is computed once; the error branch runs only when it is null.
    return F.coalesce(typed, F.when(raw.isNotNull(), F.raise_error(message)))
