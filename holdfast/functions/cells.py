"""Type conversion for CSV cells. Spark's casts are too lenient for booleans and dates and too strict for integers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from holdfast.functions.text import is_one_of
from holdfast.schemas import DATE, BOOLEAN, ISO_DATE_FORMAT, TEXT, TableSpec

# Null markers found in spreadsheet and DataFrame exports. Matching is case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NUMBER = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIME_OF_DAY = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?\z"
_INTEGRAL_DECIMAL = DecimalType(36, 0)


class TypedCell(NamedTuple):
    """A parsed cell. Unparseable text becomes null; an ``invalid`` cell also causes its file to be rejected."""

    value: Column
    invalid: Column


def missing_to_null(text: Column) -> Column:
    return F.when(~is_one_of(text, MISSING_TOKENS), text)


def to_boolean(text: Column) -> TypedCell:
    value = F.when(text.isin("True", "true"), True).when(
        text.isin("False", "false"), False
    )
    return TypedCell(value, F.lit(False))


def to_date(text: Column, date_format: str = ISO_DATE_FORMAT) -> TypedCell:
    """Parse a date using a Spark datetime pattern. ISO dates use an equivalent but faster cast."""
    if date_format != ISO_DATE_FORMAT:
        return TypedCell(F.try_to_date(text, date_format), F.lit(False))
    return TypedCell(F.when(text.rlike(_ISO_DATE), text.try_cast("date")), F.lit(False))


def to_number(text: Column, data_type: DataType) -> TypedCell:
    """Parse a number, rounding half away from zero to the type's scale. Mark it invalid if it then overflows."""
    decimal_type = (
        data_type if isinstance(data_type, DecimalType) else _INTEGRAL_DECIMAL
    )
    is_number = text.rlike(_NUMBER)
    # Decimal parsing fails on extreme exponents such as 0e99 and 1e-999999999, though both round to 0 here.
    numeric_text = F.when(F.abs(text.try_cast("double")) < 1e-9, "0").otherwise(text)
    value = F.when(is_number, numeric_text.try_cast(decimal_type).try_cast(data_type))
    return TypedCell(value, is_number & value.isNull())


def to_digits(text: Column) -> TypedCell:
    """Parse an integer and return it as a string of plain digits."""
    number = to_number(text, _INTEGRAL_DECIMAL)
    return TypedCell(number.value.cast("string"), number.invalid)


def to_time_of_day(text: Column) -> TypedCell:
    """Keep a 24-hour ``HH:mm:ss`` time with optional fractional seconds as a string. Mark anything else invalid."""
    is_time = text.rlike(_TIME_OF_DAY)
    return TypedCell(F.when(is_time, text), ~is_time)


@cache
def typed_cells(spec: TableSpec) -> Mapping[str, TypedCell]:
    """Return the type conversion for each column that is not free text, in schema order."""
    cells = {}
    for name, data_type in spec.columns.items():
        if name in spec.digit_columns:
            cells[name] = to_digits(F.col(name))
        elif name in spec.time_columns:
            cells[name] = to_time_of_day(F.col(name))
        elif data_type == BOOLEAN:
            cells[name] = to_boolean(F.col(name))
        elif data_type == DATE:
            cells[name] = to_date(F.col(name), spec.date_format)
        elif data_type != TEXT:
            cells[name] = to_number(F.col(name), data_type)
    return cells
