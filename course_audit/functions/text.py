"""String predicates and transformations. All are case- and whitespace-sensitive unless stated otherwise."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

BREADCRUMB_SEPARATOR = " > "


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return any_of(F.contains(text, F.lit(substring)) for substring in substrings)


def find_substrings(text: Column, substrings: Iterable[str]) -> Column:
    """Return an array of the given substrings that occur in the text."""
    return F.filter(
        F.lit(list(substrings)).cast("array<string>"),
        lambda substring: F.contains(text, substring),
    )


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    return any_of(F.startswith(text, F.lit(prefix)) for prefix in prefixes)


def ends_with_any(text: Column, suffixes: Iterable[str]) -> Column:
    return any_of(F.endswith(text, F.lit(suffix)) for suffix in suffixes)


def contains_pattern(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Check whether the regex matches anywhere in the text. A dot matches any character except a line feed."""
    return text.rlike(("(?diu)" if ignore_case else "(?d)") + pattern)


def matches_pattern(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Check whether the regex matches the entire text, including any trailing line feed."""
    return contains_pattern(text, rf"\A(?:{pattern})\z", ignore_case)


def initial(text: Column, prefix: str = "") -> Column:
    """Return the first character after `prefix`, or an empty string if the text ends there."""
    return F.substring(text, len(prefix) + 1, 1)


def text_after(text: Column, delimiter: str) -> Column:
    """Return the substring after the first occurrence of `delimiter`, or null if it is not found."""
    start = F.instr(text, delimiter)
    return F.when(start > 0, F.substr(text, start + len(delimiter)))


def byte_length(text: Column) -> Column:
    """Return the length in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def replace_labels(text: Column, labels: Iterable[tuple[str, str]]) -> Column:
    """Replace every occurrence of each stored label key with its display name, in the given order."""
    for key, display_name in labels:
        text = F.replace(text, F.lit(key), F.lit(display_name))
    return text


def breadcrumb(titles: Column) -> Column:
    """Join an array of titles into a breadcrumb string. Null titles become empty segments."""
    return F.array_join(titles, BREADCRUMB_SEPARATOR, null_replacement="")
