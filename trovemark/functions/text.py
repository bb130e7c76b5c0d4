"""Text normalisation, URL encoding and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements that convert form encoding to path percent-encoding, applied in order.
_FORM_TO_PATH = {"+": "%20", "*": "%2A", "%7E": "~", "%2F": "/"}

# Placeholder for nulls in a surrogate key, so that null and an empty string give different keys.
_NULL_KEY_PART = "_surrogate_key_null_"


def _capitalise(word: Column) -> Column:
    return F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2))))


def capitalise_words(text: Column) -> Column:
    """Upper-case the first character of each space-separated word and lower-case the rest.

    ``initcap`` also treats some punctuation as a word boundary, depending on session settings.
    """
    capitalised = F.array_join(F.transform(F.split(text, " "), _capitalise), " ")
    return F.when(text.contains(" "), capitalised).otherwise(_capitalise(text))


def fold_name(name: Column) -> Column:
    """Normalise a name by trimming it, collapsing repeated spaces and lower-casing it."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def tokenize_name(name: Column) -> Column:
    """Split a name into lower-case alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 bytes, leaving ASCII letters, digits and ``_.-~/`` unchanged."""
    encoded = F.url_encode(text)
    for form_token, path_token in _FORM_TO_PATH.items():
        encoded = F.replace(encoded, F.lit(form_token), F.lit(path_token))
    return encoded


def decode_base64_text(encoded: Column) -> Column:
    """Decode base64 to a UTF-8 string, returning null for invalid base64 or invalid UTF-8."""
    return F.try_validate_utf8(F.try_to_binary(encoded, F.lit("base64")).cast("string"))


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined with ``-``."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(_NULL_KEY_PART))
        for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))
