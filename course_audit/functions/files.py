"""Column expressions over a stored file's name, path, MIME type and size."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from course_audit.codes import CONTENT_ROOT, TRASH, UPLOAD_ROOT
from course_audit.functions.text import matches_pattern
from course_audit.policy import MEGABYTE, MediaRules


def is_live_file(mime_type: Column) -> Column:
    """Check whether an entry is a file that has not been deleted. Folders have no MIME type."""
    return mime_type.isNotNull() & ~mime_type.isin("", TRASH)


def has_extension(name: Column, extensions: Sequence[str]) -> Column:
    """Check whether the file name has a non-empty stem and one of the extensions (case-insensitive)."""
    if not extensions:
        return F.lit(False)
    return matches_pattern(
        name, rf".+\.(?:{'|'.join(map(re.escape, extensions))})", ignore_case=True
    )


def extract_extension(name: Column) -> Column:
    """Extract the lowercased extension (one to five alphanumerics after the last dot), or null if there is none."""
    return F.lower(F.regexp_substr(name, F.lit(r"(?<=\.)[A-Za-z0-9]{1,5}\z")))


def exceeds_mb(size: Column, megabytes: float) -> Column:
    return size > round(megabytes * MEGABYTE)


def is_too_large(name: Column, size: Column, rules: MediaRules) -> Column:
    """Check whether a file exceeds the general size threshold, or is a media file over the media threshold."""
    is_large_media = exceeds_mb(size, rules.media_floor_mb) & has_extension(
        name, rules.extensions
    )
    return exceeds_mb(size, rules.mb_threshold) | is_large_media


def size_mb(size: Column) -> Column:
    """Convert bytes to megabytes, rounded to one decimal place.

    `round` and `bround` use the decimal representation and round 1.15 to 1.2. `format_number` uses
    the binary floating-point value, which is just below 1.15, and so matches Python and C.
    """
    return F.replace(F.format_number(size / MEGABYTE, 1), F.lit(",")).cast("double")


def extract_child_folder(path: Column, root: str) -> Column:
    """Extract the name of the folder directly under `root` that contains the path, or null if there is none."""
    relative_path = F.substr(path, F.lit(len(root) + 2))
    return F.when(
        path.startswith(root + "/") & relative_path.contains("/"),
        F.substring_index(relative_path, "/", 1),
    )


def course_folder(path: Column) -> Column:
    """Extract the course folder name from a course content or student upload path."""
    return F.coalesce(
        extract_child_folder(path, CONTENT_ROOT),
        extract_child_folder(path, UPLOAD_ROOT),
    )
