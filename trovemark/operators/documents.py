"""Strict JSON parsing, evaluated only once per row."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SENTINEL = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value without recomputing it.

    Predicate pushdown inlines projected expressions into the filter. A filter on a generator's
    output cannot be pushed down, so the column is produced by exploding a single-element array.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_json_object(df: DataFrame, name: str, text: Column, fields: str) -> DataFrame:
    """Add ``text`` parsed as a struct of ``fields``; null unless it is one complete JSON object.

    ``from_json`` ignores trailing content, so the text is wrapped in an array whose second and
    last element must be a random sentinel that the input cannot forge. Declare a field as
    ``string``, which accepts any JSON value, to distinguish a type mismatch from malformed JSON.
    """
    wrapped_json = F.concat(
        F.lit('{"content":['), text, F.lit(f',{{"_seal":"{_SENTINEL}"}}]}}')
    )
    schema = f"content array<struct<{fields}, _seal string>>, damage string"
    envelope = F.col(name)
    has_sentinel = (F.array_size(envelope.content) == 2) & (
        F.get(envelope.content, 1)["_seal"] == _SENTINEL
    )
    parsed = with_column_once(
        df, name, F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumn(
        name,
        F.when(has_sentinel & envelope.damage.isNull(), F.get(envelope.content, 0)),
    )
