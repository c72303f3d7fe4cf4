"""Helpers for parsing JSON that may be truncated or malformed."""

import math
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    nanvl,
    rint,
    schema_of_variant,
    size,
    substring,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object, returning null unless it is fully well-formed and matches the schema.

    Spark's parser stops after the first complete value. To detect trailing content, the text is
    parsed as the first of exactly two array elements. The array and its second element both use
    a sentinel key that does not occur in the input.
    """
    wrapped = concat(
        lit(f'{{"{_END_SENTINEL}":['), text, lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    wrapper_schema = f"{_END_SENTINEL} array<struct<{fields_ddl}, {_END_SENTINEL} boolean>>, corrupt string"

    def is_valid(wrapper: Column) -> Column:
        has_sentinel = (size(wrapper[_END_SENTINEL]) == 2) & get(
            wrapper[_END_SENTINEL], 1
        )[_END_SENTINEL]
        return has_sentinel & wrapper["corrupt"].isNull()

    valid_wrappers = F.filter(
        array(from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)), is_valid
    )
    return get(valid_wrappers, 0)[_END_SENTINEL][0]


def json_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def parse_fields(text: Column, schema: str) -> Column:
    """Parse a flat JSON object. A type mismatch nulls only the affected field."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def finite_or_null(number: Column) -> Column:
    """Replace non-finite values with null.

    Taking the value modulo infinity turns an overflow into NaN and leaves finite values unchanged.
    """
    return nanvl(number % math.inf, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite double or return null. A plain cast accepts "NaN", "Infinity" and "12d"."""
    return finite_or_null(
        when(substring(text, -1, 1).between("0", "9"), text.try_cast("double"))
    )


def as_count(number: Column) -> Column:
    """Cast a count such as 12 or 12.0 to int, rounding half to even; null on 32-bit overflow."""
    return rint(number).try_cast("int")
