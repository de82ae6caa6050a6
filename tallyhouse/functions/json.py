"""Strict JSON parsing helpers that take and return Spark SQL expression strings."""

from __future__ import annotations

from pyspark.sql.types import DataType

_WHOLE_NUMBER = "'BIGINT'"
_NUMBER = "'BIGINT', 'DECIMAL', 'DOUBLE'"

# JSON types accepted for each column type, using Spark's variant type names.
_COMPATIBLE_JSON_TYPES = {
    "long": _WHOLE_NUMBER,
    "integer": _WHOLE_NUMBER,
    "decimal": _NUMBER,
    "double": _NUMBER,
    "string": "'STRING'",
    "boolean": "'BOOLEAN'",
}

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def json_object_expr(json_expr: str, fields_ddl: str) -> str:
    """Parse JSON into a struct of `fields_ddl`; null unless the input is exactly one JSON object.

    Spark ignores anything after the first value. To detect trailing content, the input is wrapped in an array and
    followed by a sentinel, which is only parsed as the second element if nothing else follows the object.
    """
    sentinel = f"xxhash64({json_expr})"
    wrapped = f"""concat('[', {json_expr}, ',{{"_end":', {sentinel}, '}}]')"""
    parsed = f"from_json({wrapped}, 'ARRAY<STRUCT<{fields_ddl}, _end BIGINT>>', {_STRICT_JSON_OPTIONS})"
    return f"transform(array({parsed}), pair -> if(get(pair, 1)._end = {sentinel}, pair[0], NULL))[0]"


def json_value_expr(variant: str, data_type: DataType) -> str:
    """Cast a JSON variant to `data_type`; null if out of range or of an incompatible type, such as a quoted number."""
    is_compatible = f"substring_index(schema_of_variant({variant}), '(', 1) IN ({_COMPATIBLE_JSON_TYPES[data_type.typeName()]})"
    return (
        f"if({is_compatible}, try_cast({variant} AS {data_type.simpleString()}), NULL)"
    )
