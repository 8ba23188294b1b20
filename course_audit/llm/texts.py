"""Text helpers shared by the operators. Null is treated as empty, and only ASCII whitespace separates words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Same whitespace characters as Python's `bytes.split` and `bytes.strip`.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8(text: Column | str) -> Column:
    """Cast the text to UTF-8 bytes, so Python can search and hash it without decoding."""
    return null_to_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")
