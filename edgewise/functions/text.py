"""Text expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim


def fold_ascii(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def query_shape(text: Column | str) -> Column:
    """Normalize a query by masking quoted strings and numbers as ``?`` and collapsing whitespace."""
    masked = regexp_replace(text, "'[^']*'|[0-9]+", "?")
    return trim(regexp_replace(masked, r"[ \t\r\n]+", " "))
