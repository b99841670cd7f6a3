"""Column expressions for tokenizing text and building document keys."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns for a whitespace-delimited token, and for a word with no ASCII punctuation or ASCII uppercase letters.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

WHITESPACE_CHARS = " \t\n\v\f\r"

DOCUMENT_KEY = ("key_id", "key_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def extract_words(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def digest(value: Column | str) -> Column:
    """Return a 16-byte hash to use as a join key, which avoids shuffling the full text."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which are never null and distinguish texts with duplicate or null ids."""
    key_exprs = F.coalesce("doc_id", F.lit(0)), F.xxhash64("doc_id", "text")
    return [expr.alias(name) for expr, name in zip(key_exprs, DOCUMENT_KEY)]


def with_document_key(documents: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return documents.select(*document_key(), F.struct("*").alias("row"))
