"""Normalize person names so that spelling variants compare equal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(column: str) -> Column:
    """Lowercase a name, collapse each run of whitespace to one space and trim it."""
    return F.trim(F.regexp_replace(F.lower(column), r"[ \t\r\n\xA0]+", " "))


def tokenize_name(column: str) -> Column:
    """Split a name into lowercase, NFKD-normalized tokens without accents, punctuation or symbols."""
    # Spark has no built-in function for Unicode normalization.
    normalize_udf = F.pandas_udf(lambda names: names.str.normalize("NFKD"), "string")
    normalized = F.regexp_replace(
        F.lower(normalize_udf(column)), r"[\p{InCombiningDiacriticalMarks}'’]", ""
    )
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"), 0)
