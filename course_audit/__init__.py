"""Spark jobs that audit a learning management system (LMS) and its file store."""

from course_audit.policy import Policy
from course_audit.session import build_session
from course_audit.sources.site import Site, open_site

__all__ = ["Policy", "Site", "build_session", "open_site"]
