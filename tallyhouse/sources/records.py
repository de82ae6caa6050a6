"""Parse delivered lines into typed records, with a rejection reason for each malformed line.

Spark's CSV and JSON parsers are permissive in ways that corrupt a load: they read "12,50" as 1250, repair
broken quotes, cannot distinguish `""` from a missing value, and ignore trailing content after a JSON object. This
module instead validates lines against the feed's declared schema, using only built-in functions.

Both parsers take a `line` column and add the feed's columns, `reason` (null for a well-formed record) and
`bad_column`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.functions.json import json_object_expr, json_value_expr
from tallyhouse.schemas import DATE, STRING, Feed

# Rejection reasons: the line's structure does not match the feed, or a value is invalid for its column type.
SHAPE, VALUE = "shape", "value"

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive quantifiers keep
# matching time linear and stack depth constant, regardless of field length.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# Accepted text format for each type. Numeric ranges and calendar validity are checked by the cast.
_TYPE_PATTERNS = {
    "long": r"[+-]?[0-9]+",
    "integer": r"[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(?:\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
}


def parse_csv(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse one CSV field per column, without trimming. An unquoted empty field is null; `""` is an empty string."""
    fields_sql = rf"""CASE WHEN NOT contains(line, '"') THEN split(line, ',')
                       WHEN line RLIKE r'\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z'
                       THEN regexp_extract_all(line || ',', r'({_CSV_FIELD}),') END"""

    def unquote_sql(field: str) -> str:
        unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
        return f"""CASE WHEN startswith({field}, '"') THEN {unescaped} WHEN {field} <> '' THEN {field} END"""

    string_exprs = {
        f"_{name}": unquote_sql(f"get(_fields, {index})")
        for index, name in enumerate(feed.columns)
    }
    return _add_parse_results(
        _with_expressions(
            _with_expressions(lines, {"_fields": fields_sql}), string_exprs
        ),
        has_shape=f"array_size(_fields) = {len(feed.columns)}",
        values={
            column.name: _strict_cast_sql(f"_{column.name}", column.dataType)
            for column in feed.schema
        },
        is_given={name: f"_{name} IS NOT NULL" for name in feed.columns},
    ).drop("_fields", *string_exprs)


def parse_json(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse one JSON object per line. Missing and null fields become null; fields not in the schema are ignored."""

    def cast_sql(field: str, data_type: DataType) -> str:
        return (
            _strict_cast_sql(json_value_expr(field, STRING), DATE)
            if data_type == DATE
            else json_value_expr(field, data_type)
        )

    record_sql = json_object_expr(
        "line", ", ".join(f"{name} VARIANT" for name in feed.columns)
    )
    return _add_parse_results(
        _with_expressions(lines, {"_record": record_sql}),
        has_shape="_record IS NOT NULL",
        values={
            column.name: cast_sql(f"_record.{column.name}", column.dataType)
            for column in feed.schema
        },
        is_given={
            name: f"_record.{name} IS NOT NULL AND NOT is_variant_null(_record.{name})"
            for name in feed.columns
        },
    ).drop("_record")


def _strict_cast_sql(expr: str, data_type: DataType) -> str:
    if data_type == STRING:
        return expr
    pattern = _TYPE_PATTERNS[data_type.typeName()]
    return rf"CASE WHEN {expr} RLIKE r'\A{pattern}\z' THEN try_cast({expr} AS {data_type.simpleString()}) END"


def _with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in expressions.items())
    )


def _add_parse_results(
    df: DataFrame,
    has_shape: str,
    values: Mapping[str, str],
    is_given: Mapping[str, str],
) -> DataFrame:
    """Add the typed `values`, `reason` and `bad_column`. A value that is present but casts to null is invalid."""
    invalid_cases = " ".join(
        f"WHEN {name} IS NULL AND {present} THEN '{name}'"
        for name, present in is_given.items()
    )
    typed_df = _with_expressions(
        _with_expressions(df, values), {"_misfit": f"CASE {invalid_cases} END"}
    )
    validation_sql = f"""struct(
        if({has_shape}, if(_misfit IS NULL, NULL, '{VALUE}'), '{SHAPE}') AS reason,
        if({has_shape}, _misfit, NULL) AS bad_column
    )"""
    # The generator blocks predicate pushdown on the validation columns, which would repeat the parse for each column.
    return typed_df.select("*", F.expr(f"inline(array({validation_sql}))")).drop(
        "_misfit"
    )
