"""Site-specific conventions and audit thresholds. The defaults describe the example university."""

import re
from dataclasses import dataclass
from datetime import datetime

# The term and run time that a job uses when the caller doesn't specify them.
DEFAULT_TERM = "1157"
DEFAULT_RUN_AT = datetime(2016, 3, 1, 6)
DEFAULT_AS_OF = DEFAULT_RUN_AT.date()

STALE_AFTER_DAYS = 365
MEGABYTE = 1_000_000


@dataclass(frozen=True)
class CourseRules:
    """The course id format: `<term><campus_marker><subject>-...<suffix>`."""

    term_pattern: str = "1[0-9]{2}[1478]"
    campus_marker: str = "-UNI00-"
    credit_suffix: str = ".UNI-SIS"
    master_suffix: str = ".CONTENT"
    zero_credit_suffix: str = ".ZERO-CREDIT"
    manager_role: str = "ENROLLMENT-MANAGER"
    # The standard reports cover only subjects that start with A-Z and logins that start with a-z.
    letter_initials_only: bool = True

    def is_term(self, term: str) -> bool:
        return re.fullmatch(self.term_pattern, term) is not None

    def term_prefix(self, term: str) -> str:
        """Return the course id prefix for the term. Raise `ValueError` if the term is malformed."""
        if not isinstance(term, str) or not self.is_term(term):
            raise ValueError(
                f"invalid term {term!r}: it must match {self.term_pattern}"
            )
        return term + self.campus_marker


@dataclass(frozen=True)
class ContentRules:
    """Content display names, and patterns that identify content from deprecated services."""

    # Pairs of stored label key and display name. Replacements are applied in this order.
    labels: tuple[tuple[str, str], ...] = (
        ("VISTA_ORGANIZER_PAGES.label", "Course Content"),
        ("COURSE_DEFAULT.Content.CONTENT_LINK.label", "Content"),
    )
    retiring_handler: str = "resource/x-bbgs-nbc-contentintegration"
    retiring_player: str = "https://media.example.edu/~video/mediaPlayer"
    # Library reserve file names: the strict pattern, and a looser one that exempts an HTML file from the audit.
    reserve_pattern: str = r"(DVD|VT|T)[0-9]{2,5}_(.+)\.html"
    loose_reserve_pattern: str = r"(DVD|VT|T)[0-9]{2,5}_(.+).html"


@dataclass(frozen=True)
class LinkRules:
    """Hosts and keyword lists for the link audit, matched against lowercased URLs."""

    site_url: str = "https://unilms.example.edu/"
    site_marker: str = "unilms"
    mail_redirect: str = "mail.example.edu/owa/redir.aspx"
    editor_images: str = "/images/ci/"
    # Keywords that identify a URL as internal to the LMS.
    lms_markers: tuple[str, ...] = (
        "courses",
        "webapps",
        "bbcswebdav",
        "webct",
        "vista",
    )
    # Shared LMS folders and tools, whose links work from any course.
    exemptions: tuple[str, ...] = (
        "/institution/",
        "/execute/viewdocumentation?",
        "/wvms-bb-unilms",
        "/bb-collaborate-unilms",
        "/vtbe-tinymce/tiny_mce",
        "webapps/login",
        "webapps/portal",
        "bbgs-nbc-content-integration-unilms",
        "bb-selfpeer-unilms",
    )
    # Prefixes and substrings that indicate a URL is not a relative file path.
    safe_prefixes: tuple[str, ...] = (
        "https://",
        "http://",
        "www",
        "javascript:",
        "mailto:",
        "#",
        "data:image/",
    )
    safe_substrings: tuple[str, ...] = ("webapps", ".com", ".net", ".edu", ".org")


@dataclass(frozen=True)
class MediaRules:
    """File size limits: `mb_threshold` applies to all files, and `media_floor_mb` also applies to media files."""

    mb_threshold: float = 50
    media_floor_mb: float = 1
    # Audio and video formats that should be streamed rather than downloaded.
    extensions: tuple[str, ...] = tuple(
        "aiff wav flac m4a wma mp3 aac ra rm aup mid 3gp avi flv m1v m2v fla m4v mkv mov mpeg mpg swf wmv".split()
    )


@dataclass(frozen=True)
class OrphanRules:
    """Orphan report options. `in_terabytes` uses the legacy spreadsheet format: whole megabytes divided by a million."""

    in_terabytes: bool = False


@dataclass(frozen=True)
class Policy:
    """All site-specific rules."""

    courses: CourseRules = CourseRules()
    content: ContentRules = ContentRules()
    links: LinkRules = LinkRules()
    media: MediaRules = MediaRules()
    orphans: OrphanRules = OrphanRules()
