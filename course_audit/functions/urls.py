"""Normalise and parse URLs, and classify them using the site's link rules.

A *managed* link references a stored file by id, so the LMS keeps it working when a course is
copied. A *hard* link references a path, so it breaks or keeps pointing at the old course.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from course_audit.codes import (
    CONTENT_ROOT,
    FILE_ID_MARKER,
    SITE_PLACEHOLDER,
    STORE_MOUNT,
)
from course_audit.functions.text import contains_any, starts_with_any, text_after
from course_audit.policy import LinkRules

FLAGGED_RULES = ("mail_redirect", "lms_path", "relative")
COURSE_FILES = f"/{STORE_MOUNT}{CONTENT_ROOT}/"

# Unicode whitespace plus the separators U+001C to U+001F. The highest such code point is U+3000.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def normalize_url(url: Column, rules: LinkRules) -> Column:
    """Normalise a URL: trim whitespace, encode spaces as `%20`, expand the site placeholder, and lowercase.

    A blank URL becomes the empty string.
    """
    trimmed = F.btrim(_decode_spaces(url), F.lit(_WHITESPACE_CHARS))
    encoded = F.replace(trimmed, F.lit(" "), F.lit("%20"))
    return F.lower(F.replace(encoded, F.lit(SITE_PLACEHOLDER), F.lit(rules.site_url)))


def classify_url(url: Column, rules: LinkRules) -> Column:
    """Return the name of the first rule that matches a normalised URL."""
    is_http = starts_with_any(url, ("http://", "https://"))
    is_allowlisted = starts_with_any(url, rules.safe_prefixes) | contains_any(
        url, rules.safe_substrings
    )
    return (
        F.when(url.contains(rules.mail_redirect), "mail_redirect")
        .when(url == "about:blank", "blank_page")
        .when(url.contains(FILE_ID_MARKER) & url.contains(STORE_MOUNT), "managed_file")
        .when(is_http & ~url.contains(rules.site_marker), "external")
        .when(url.contains(rules.editor_images), "editor_image")
        .when(
            contains_any(url, rules.lms_markers) & ~contains_any(url, rules.exemptions),
            "lms_path",
        )
        .when(~is_allowlisted, "relative")
        .otherwise("other")
    )


def is_flagged(rule: Column) -> Column:
    """Check whether links that match this rule count as hard links."""
    return F.array_contains(F.lit(list(FLAGGED_RULES)), rule)


def host_of(url: Column) -> Column:
    """Extract the host of an absolute URL, without user info or port. Empty for any other URL."""
    authority = F.regexp_extract(url, r"\A[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    return F.regexp_replace(F.substring_index(authority, "@", -1), r":[0-9]+\z", "")


def strip_query(url: Column) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def links_to_course_files(url: Column) -> Column:
    """Check whether a normalised URL references a path in a course's content folder."""
    return url.contains(COURSE_FILES)


def extract_linked_path(url: Column) -> Column:
    """Extract the file store path from a normalised URL that points into a course folder, otherwise null."""
    return F.concat(F.lit(CONTENT_ROOT + "/"), _extract_course_files_path(url))


def extract_linked_course(url: Column) -> Column:
    """Extract the lowercased course id from a normalised URL that points into a course folder, otherwise null."""
    return F.substring_index(_extract_course_files_path(url), "/", 1)


def extract_linked_course_key(url: Column) -> Column:
    """Extract the course key from an LMS page URL, such as 12 from `course_id=_12_1`, or null if absent."""
    return F.regexp_extract(url, "[?&]course_id=_([0-9]{1,18})_", 1).try_cast("long")


def redirect_target(url: Column) -> Column:
    """Extract and decode the `url` query parameter of a raw redirect URL, or null if absent or malformed."""
    encoded = F.regexp_substr(url, F.lit(r"(?i)(?<=[?&]url=)[^&#\s]+"))
    return F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def managed_file_id(url: Column) -> Column:
    """Extract the file id from a managed link, or null if absent."""
    return F.regexp_extract(url, FILE_ID_MARKER + "-([0-9]{1,18})_", 1).try_cast("long")


def managed_url(file_id: Column) -> Column:
    """Build the managed link for a stored file, in the format used by the content editor."""
    return F.concat(
        F.lit(f"{SITE_PLACEHOLDER}{STORE_MOUNT}/{FILE_ID_MARKER}-"),
        file_id.cast("string"),
        F.lit("_1"),
    )


def _extract_course_files_path(url: Column) -> Column:
    return _decode_spaces(strip_query(text_after(url, COURSE_FILES)))


def _decode_spaces(url: Column) -> Column:
    return F.replace(url, F.lit("%20"), F.lit(" "))
