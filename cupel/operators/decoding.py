"""Strict decoding of JSON objects, for batch and streaming DataFrames."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    explode,
    from_json,
    get_json_object,
    json_array_length,
    length,
    lit,
    overlay,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from cupel.sources.tables import to_struct_type

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_faulty",
}
_WHITESPACE = " \t\r\n"
# Randomly generated per process to avoid collisions with input data.
_SENTINEL_KEY = f"_{secrets.token_hex(6)}"
_SENTINEL_SUFFIX = f',"{_SENTINEL_KEY}":true'
_SENTINEL_ONLY_PATTERN = (
    rf"\A[{_WHITESPACE}]*\{{[{_WHITESPACE}]*{_SENTINEL_SUFFIX}\}}\z"
)

# Matches the start of a string that Spark serialised from a float, negative zero, array or object.
_MAYBE_REFORMATTED_PATTERN = r'\A(?:-?\d+\.|0\z|[\[{]|"?-?Infinity)'
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d.eE+-]++)'


def decode_json(
    df: DataFrame, json_col: Column, schema: StructType | str, output_col: str
) -> DataFrame:
    """Add the struct ``output_col``, which is null unless ``json_col`` is exactly one JSON object.

    A missing or wrongly typed field is null and does not affect other fields. A top-level string
    field receives any non-string value as JSON, with the original number formatting preserved.

    On its own, ``from_json`` ignores content after the first value and returns partial results
    for truncated input. To detect both, a sentinel field is inserted before the last character,
    where it is only parsed if that character closes the object. Only corrupt records are
    rescanned, to distinguish syntax errors from type mismatches.
    """
    output_schema = to_struct_type(schema)
    parse_schema = (
        StructType(list(output_schema))
        .add(_SENTINEL_KEY, "boolean")
        .add("_faulty", "string")
    )
    json_bytes = btrim(json_col, lit(_WHITESPACE)).cast("binary")
    with_sentinel = overlay(
        json_bytes, lit(_SENTINEL_SUFFIX.encode()), length(json_bytes), 0
    ).cast("string")
    # The explode blocks predicate pushdown, so downstream filters don't repeat the parsing.
    parsed_df = df.withColumn(
        output_col, from_json(with_sentinel, parse_schema, _STRICT_JSON_OPTIONS)
    ).withColumn(output_col, explode(array(output_col)))

    document = col(output_col)
    corrupt_record = col(output_col)["_faulty"]
    has_valid_syntax = (
        json_array_length(concat(lit("["), corrupt_record, lit("]"))) == 1
    )
    is_json_object = (
        when(corrupt_record.isNull(), document[_SENTINEL_KEY])
        .when(document[_SENTINEL_KEY], has_valid_syntax)
        .otherwise(corrupt_record.rlike(_SENTINEL_ONLY_PATTERN))
    )
    values = [
        (
            _preserve_number_format(
                document[field.name], json_col, f"$['{field.name}']"
            ).alias(field.name)
            if isinstance(field.dataType, StringType)
            else document[field.name].alias(field.name)
        )
        for field in output_schema
    ]
    return parsed_df.withColumn(
        output_col, explode(array(when(is_json_object, struct(*values))))
    )


def extract_json_text(json_col: Column, path: str) -> Column:
    """Extract the value at ``path`` from valid JSON, as ``decode_json`` reads a string field."""
    return _preserve_number_format(get_json_object(json_col, path), json_col, path)


def _preserve_number_format(value: Column, json_col: Column, path: str) -> Column:
    """Re-extract values Spark may have reformatted (1.50 to 1.5), quoting their numbers first."""
    quoted_json = regexp_replace(
        json_col, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL_KEY}<$2>{_SENTINEL_KEY}"'
    )
    raw_value = regexp_replace(
        get_json_object(quoted_json, path), f'"?{_SENTINEL_KEY}<|>{_SENTINEL_KEY}"?', ""
    )
    return when(value.rlike(_MAYBE_REFORMATTED_PATTERN), raw_value).otherwise(value)
