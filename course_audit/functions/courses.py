"""Column expressions that derive course attributes from course ids and dates."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from course_audit.functions.text import ends_with_any, text_after
from course_audit.policy import CourseRules

NO_TERM = "none"
ALL_TERMS = "all"


def in_term(
    id_or_path: Column, term: str | None, rules: CourseRules, under: str = ""
) -> Column:
    """Check whether a course id, or a path prefixed with `under`, belongs to the term.

    If `term` is None, every non-null id matches. Uses a prefix match to allow predicate pushdown.
    """
    return id_or_path.startswith(
        under if term is None else under + rules.term_prefix(term)
    )


def term_of(course_id: Column, rules: CourseRules) -> Column:
    """Extract the term code from the start of the course id, or null if the course has no term."""
    return F.regexp_substr(
        course_id,
        F.lit(rf"\A(?:{rules.term_pattern})(?={re.escape(rules.campus_marker)})"),
    )


def term_label(course_id: Column, rules: CourseRules) -> Column:
    """Return the term code as a grouping key, using `none` for courses with no term."""
    return F.coalesce(term_of(course_id, rules), F.lit(NO_TERM))


def term_year(term: Column) -> Column:
    return F.substring(term, 2, 2).cast("int") + 2000


def term_season(term: Column) -> Column:
    return F.substring(term, 4, 1).cast("int")


def subject_of(course_id: Column, rules: CourseRules) -> Column:
    """Extract the subject between the term prefix and the next dash, or null if the course has no term."""
    subject = F.substring_index(text_after(course_id, rules.campus_marker), "-", 1)
    return F.when(term_of(course_id, rules).isNotNull(), subject)


def kind_of(course_id: Column, rules: CourseRules) -> Column:
    return (
        F.when(course_id.endswith(rules.credit_suffix), "credit")
        .when(course_id.endswith(rules.master_suffix), "master")
        .when(course_id.endswith(rules.zero_credit_suffix), "zero_credit")
        .otherwise("other")
    )


def is_non_credit(course_id: Column, rules: CourseRules) -> Column:
    """Check that the course is neither synced from the student system nor a master copy. Null for a null id."""
    return ~ends_with_any(course_id, (rules.credit_suffix, rules.master_suffix))


def cutoff_timestamp(as_of: date, days: int = 0) -> Column:
    """Return the start of the day `days` days before `as_of`, as a `timestamp_ntz`."""
    return F.date_sub(F.to_date(F.lit(f"{as_of:%Y-%m-%d}")), days).cast("timestamp_ntz")


def is_inactive(last_access: Column, created: Column, cutoff: Column) -> Column:
    """Check whether a course was last accessed after its creation and no later than `cutoff`."""
    return (last_access <= cutoff) & (last_access > created)
