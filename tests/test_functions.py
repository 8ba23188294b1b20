from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from course_audit.functions import courses, files, text, urls
from course_audit.policy import ContentRules, CourseRules, LinkRules, MediaRules
from tests.support import evaluate

SITE_URL = "https://unilms.example.edu/"
EMBEDDED_FILE_STUB = "@X@EmbeddedFile.requestUrlStub@X@"


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_normalize_url(spark):
    cases = {
        "%20My Notes.PDF%20": "my%20notes.pdf",
        "\u00a0\x1c\t%20 a\tb\u3000\x85\n": "a\tb",
        "\u200bA": "\u200ba",
        " %20\n": "",
        f"{EMBEDDED_FILE_STUB}Webapps/{EMBEDDED_FILE_STUB}": f"{SITE_URL}webapps/{SITE_URL}",
        EMBEDDED_FILE_STUB.lower(): EMBEDDED_FILE_STUB.lower(),
        "İÉΣ": "İÉΣ".lower(),
        None: None,
    }
    assert_cases(spark, lambda url: urls.normalize_url(url, LinkRules()), cases)


def test_classify_url_uses_first_matching_rule(spark):
    cases = {
        "https://mail.example.edu/owa/redir.aspx?c=1": "mail_redirect",
        "about:blank": "blank_page",
        "about:blank#": "relative",
        f"{SITE_URL}bbcswebdav/xid-1_1": "managed_file",
        "/bbcswebdav/courses/c1/oxide.pdf": "managed_file",
        "https://example.com/courses/1": "external",
        "https://example.com/unilms/courses/1": "lms_path",
        "/images/ci/courses.gif": "editor_image",
        f"{SITE_URL}bbcswebdav/courses/c1/a.pdf": "lms_path",
        "www.example.com/courses/1": "lms_path",
        "my%20notes.pdf": "relative",
        "/bbcswebdav/institution/logo.png": "relative",
        f"{SITE_URL}bbcswebdav/institution/logo.png": "other",
        "/webapps/login": "other",
        "mailto:help@example.edu": "other",
        "#top": "other",
        "my.company.pdf": "other",
    }
    assert_cases(spark, lambda url: urls.classify_url(url, LinkRules()), cases)


def test_classify_url_with_custom_site_rules(spark):
    rules = LinkRules(
        site_url="https://learn.example/",
        site_marker="learn.example",
        exemptions=(),
        safe_prefixes=(),
    )
    cases = {
        f"{EMBEDDED_FILE_STUB}webapps/login": "lms_path",
        f"{SITE_URL}courses/1": "external",
        "#top": "relative",
    }
    assert_cases(
        spark,
        lambda url: urls.classify_url(urls.normalize_url(url, rules), rules),
        cases,
    )


def test_host_of(spark):
    cases = {
        "https://www.a.example/x@y": "www.a.example",
        "http://me:p@ss@a.example:8080?q": "a.example",
        "http://a.example:#x": "a.example:",
        "http:///x": "",
    }
    assert_cases(spark, urls.host_of, cases)


def test_link_target_extraction(spark):
    cases = {
        "/bbcswebdav/courses/c%201/a%2bb%20c.pdf?v=1#p": (
            "/courses/c 1/a%2bb c.pdf",
            "c 1",
        ),
        "/go?to=/bbcswebdav/courses/a/bbcswebdav/courses/b#x": (
            "/courses/a/bbcswebdav/courses/b",
            "a",
        ),
        "/bbcswebdav/courses/": ("/courses/", ""),
        "/courses/a": (None, None),
    }
    assert_cases(
        spark,
        lambda url: F.struct(
            urls.extract_linked_path(url), urls.extract_linked_course(url)
        ),
        cases,
    )
    assert_cases(
        spark,
        urls.managed_file_id,
        {"rid-1_1/xid-007_1/xid-8_1": 7, f"xid-{'9' * 19}_1": None, "xid-1": None},
    )


def test_redirect_target(spark):
    cases = {
        "/redir.aspx?C=1&URL=http%3A%2F%2Fa.example%2FC++%C3%A9&x=1": "http://a.example/C++é",
        "/redir.aspx?curl=x&url=": None,
        "/redir.aspx?url=100%": None,
    }
    assert_cases(spark, urls.redirect_target, cases)


def test_size_mb_rounds_like_python(spark):
    rng = Random(0)
    midpoints = [
        n * 100_000 + 50_000 for n in [*range(3000), *rng.sample(range(10**9), 3000)]
    ]
    sizes = [
        0,
        1,
        -1_150_000,
        2**53,
        *midpoints,
        *(midpoint + rng.choice([-1, 1]) for midpoint in midpoints),
    ]
    assert_cases(
        spark,
        files.size_mb,
        {None: None} | {size: round(size / 1e6, 1) for size in sizes},
        "bigint",
    )


def test_has_extension(spark):
    cases = {
        "a.mp3": True,
        "A.B.MOV": True,
        "\r.ra": True,
        "a.mp4": False,
        ".mp3": False,
        "amp3": False,
    }
    cases |= {
        "a.mp3\n": False,
        "a\nb.mp3": False,
        "a.mp3 ": False,
        "a.mp3.bak": False,
        None: None,
    }
    assert_cases(
        spark, lambda name: files.has_extension(name, MediaRules().extensions), cases
    )
    assert_cases(
        spark,
        lambda name: files.has_extension(name, ["c++"]),
        {"a.c++": True, "a.cc": False},
    )
    assert_cases(spark, lambda name: files.has_extension(name, []), {"a.": False})


@pytest.mark.parametrize(
    ("name", "limit"), [("a.mp3", 1_000_000), ("a.pdf", 50_000_000)]
)
def test_is_too_large_only_above_limit(spark, name, limit):
    cases = {limit: False, limit + 1: True, None: None}
    assert_cases(
        spark,
        lambda size: files.is_too_large(F.lit(name), size, MediaRules()),
        cases,
        "bigint",
    )


def test_course_folder(spark):
    cases = {
        "/courses/A 1/x/y": "A 1",
        "/internal/courses/B/": "B",
        "/courses//x": "",
        "/courses/A": None,
    }
    assert_cases(
        spark,
        files.course_folder,
        cases | {"/Courses/A/x": None, "/institution/courses/A/x": None, None: None},
    )


@pytest.mark.parametrize(
    "term", ["1152", "all", "1157%", "11577", "1157\n", "", "١١٥٧", 1157]
)
def test_malformed_terms_are_rejected(term):
    with pytest.raises(ValueError, match="invalid term"):
        CourseRules().term_prefix(term)


def test_course_id_parsing(spark):
    def parse_course_id(course_id):
        extractors = (courses.term_of, courses.subject_of, courses.kind_of)
        return F.struct(*(extract(course_id, CourseRules()) for extract in extractors))

    cases = {
        "1157-UNI00-BIO-1.UNI-SIS": ("1157", "BIO", "credit"),
        "1161-UNI00-": ("1161", "", "other"),
        "1152-UNI00-BIO.CONTENT": (None, None, "master"),
        " 1157-UNI00-BIO.ZERO-CREDIT ": (None, None, "other"),
        None: (None, None, "other"),
    }
    assert_cases(spark, parse_course_id, cases)


def test_cutoff_truncates_to_midnight_and_counts_leap_days(spark):
    cutoffs_df = spark.range(1).select(
        courses.cutoff_timestamp(date(2016, 3, 1), 365),
        courses.cutoff_timestamp(datetime(2016, 3, 1, 23)),
    )
    assert tuple(cutoffs_df.first()) == (datetime(2015, 3, 2), datetime(2016, 3, 1))


def test_replace_labels_is_global_and_case_sensitive(spark):
    cases = {
        "VISTA_ORGANIZER_PAGES.label/VISTA_ORGANIZER_PAGES.label": "Course Content/Course Content",
        "My COURSE_DEFAULT.Content.CONTENT_LINK.label": "My Content",
        "vista_organizer_pages.label": "vista_organizer_pages.label",
    }
    assert_cases(
        spark, lambda title: text.replace_labels(title, ContentRules().labels), cases
    )
