"""Tests that compare approximations with exact results, and model predictions with held-out labels."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from course_audit import Policy, open_site
from course_audit.models import abandonment
from course_audit.models.hardlink_risk import predict_hardlink_risk
from course_audit.models.logistic import with_risk
from course_audit.models.mime_types import predict_missing_mime_type
from course_audit.models.storage_forecast import forecast_term_storage
from course_audit.plans.courses.units import approx_active_users
from course_audit.plans.links.extraction import classify_links
from course_audit.plans.links.suggestions import suggest_link_rules
from course_audit.plans.storage.files import approx_file_size_quantiles
from course_audit.policy import LinkRules
from course_audit.statements import statement
from tests.support import (
    CREATED_AT,
    anchor,
    to_multiset,
    course,
    connect_duckdb,
    item,
    path,
    rows,
    make_site,
)


@pytest.fixture(scope="module")
def site(spark, data_dir):
    return open_site(spark, data_dir / "sf0.1")


@pytest.fixture(scope="module")
def exact(data_dir):
    return (
        lambda name: connect_duckdb(data_dir / "sf0.1").sql(statement(name)).fetchall()
    )


def area_under_curve(scores, labels):
    """Compute ROC AUC: the probability that a positive outranks a negative, with ties counting half."""
    labels = np.array(labels)
    positive_count = labels.sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].sum() - positive_count * (positive_count + 1) / 2) / (
        positive_count * (len(labels) - positive_count)
    )


def test_approx_active_users_are_within_five_percent(spark, site, exact):
    estimates = {
        (unit, term): users
        for unit, term, users in rows(approx_active_users(spark, site))
    }
    expected = {
        (unit, term): users for unit, term, users in exact("exact_active_users")
    }
    assert estimates == pytest.approx(expected, rel=0.05, abs=3)


def test_size_quantile_rank_error_is_within_half_a_percent(spark, site, exact):
    sizes_by_type = defaultdict(list)
    for _, size, mime_type in exact("live_files"):
        if size is not None:
            sizes_by_type[mime_type].append(size)
    quantiles = rows(approx_file_size_quantiles(spark, site))
    assert to_multiset(row[:2] for row in quantiles) == to_multiset(
        (mime_type, percentile)
        for mime_type in sizes_by_type
        for percentile in (50, 90, 99)
    )
    for mime_type, percentile, count, size in quantiles:
        assert (
            count == len(sizes_by_type[mime_type]) and size in sizes_by_type[mime_type]
        )
        assert (
            sum(other < size for other in sizes_by_type[mime_type])
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(other <= size for other in sizes_by_type[mime_type])
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_hardlink_risk_beats_baselines_without_label_leakage(spark, site, exact):
    risks = {pk1: risk for pk1, _, risk in rows(predict_hardlink_risk(spark, site))}
    flagged_courses = {row[0] for row in exact("flagged_items")}
    item_counts = Counter(dict(rows(site.items.groupBy("course_pk1").count())))
    labels = np.array([pk1 in flagged_courses for pk1 in risks])
    base_rate = np.mean(
        [pk1 in flagged_courses for pk1, _ in exact("course_terms") if pk1 not in risks]
    )

    assert risks.keys() == {row[0] for row in exact("term_courses")}
    scores = np.array(list(risks.values()))
    assert (
        area_under_curve(scores, labels)
        > area_under_curve([item_counts[pk1] for pk1 in risks], labels) + 0.1
    )
    assert np.mean((scores - labels) ** 2) < 0.8 * np.mean((base_rate - labels) ** 2)

    masked_body = F.when(~F.expr(f"crsmain_pk1 IN {tuple(risks)}"), F.col("main_data"))
    masked_site = site.with_table(
        "course_contents",
        site.table("course_contents").withColumn("main_data", masked_body),
    )
    assert {
        pk1: risk for pk1, _, risk in rows(predict_hardlink_risk(spark, masked_site))
    } == risks


@pytest.mark.parametrize(
    ("others", "expected"), [([], 0.5), ([course(2, "ORG"), course(3, None)], 0.25)]
)
def test_hardlink_risk_with_insufficient_training_data(spark, others, expected):
    risks_df = predict_hardlink_risk(
        spark, make_site(spark, course_main=[course(1), *others])
    )
    assert rows(risks_df.select("course_pk1", "risk")) == [(1, expected)]


def test_abandonment_model_beats_idle_days_baseline_on_holdout(site):
    history_df = abandonment.get_active_courses(site, date(2015, 3, 2), 365)
    is_holdout = F.xxhash64("course_pk1") % 3 == 0
    scored_pdf = with_risk(
        history_df.where(is_holdout),
        history_df.where(~is_holdout),
        abandonment.FEATURES,
    ).toPandas()
    assert area_under_curve(scored_pdf.risk, scored_pdf.label) > max(
        0.7, area_under_curve(scored_pdf.idle_days, scored_pdf.label)
    )


def test_long_idle_courses_rank_above_recently_accessed_courses(spark, site):
    scored_pdf = abandonment.predict_course_abandonment(spark, site).toPandas()
    extremes_pdf = scored_pdf[(scored_pdf.idle_days > 180) | (scored_pdf.idle_days < 7)]
    assert area_under_curve(extremes_pdf.risk, extremes_pdf.idle_days > 180) > 0.7


def test_abandonment_scores_only_active_non_credit_courses(spark):
    last_year = datetime(2015, 2, 1)
    now = datetime(2016, 2, 1)
    access_times = {f"SANDBOX-{n}": [last_year] for n in range(20)} | {
        f"ORG-{n}": [last_year, now] for n in range(20)
    }
    access_times |= {
        "SANDBOX-new": [now],
        "ORG-new": [now],
        "ORG-never": [None],
        "ORG.UNI-SIS": [now],
        None: [now],
    }
    creation_times = {"SANDBOX-undated": None, "SANDBOX-restored": now}
    access_times |= dict.fromkeys(creation_times, [now])
    site = make_site(
        spark,
        course_main=[
            course(pk1, course_id, created=creation_times.get(course_id, CREATED_AT))
            for pk1, course_id in enumerate(access_times)
        ],
        course_users=[
            (pk1, 1, "S", time)
            for pk1, times in enumerate(access_times.values())
            for time in times
        ],
    )
    risks = dict(
        rows(
            abandonment.predict_course_abandonment(spark, site).select(
                "course_id", "risk"
            )
        )
    )
    assert risks.keys() == {
        "SANDBOX-new",
        "ORG-new",
        *creation_times,
        *(f"ORG-{n}" for n in range(20)),
    }
    assert risks["SANDBOX-new"] > 0.8 and risks["ORG-new"] < 0.2
    assert risks["SANDBOX-undated"] == risks["SANDBOX-restored"] == 0


def test_masked_mime_types_are_predicted_accurately(spark, site, exact):
    holdout_types = {
        file_id: mime_type
        for file_id, _, mime_type in exact("live_files")
        if file_id % 10 == 0
    }
    masked_files_df = site.table("xyf_files").withColumn(
        "mime_type", F.when(F.col("file_id") % 10 != 0, F.col("mime_type"))
    )
    predictions_df = predict_missing_mime_type(
        spark, site.with_table("xyf_files", masked_files_df)
    )
    predictions = [row for row in rows(predictions_df) if row[0] in holdout_types]
    accuracy = np.mean(
        [
            predicted_type == holdout_types[file_id]
            for file_id, _, predicted_type, _ in predictions
        ]
    )
    assert len(predictions) > 0.9 * len(holdout_types) and accuracy > 0.9
    assert np.mean([confidence for *_, confidence in predictions]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_mime_type_prediction_falls_back_from_extension_to_size(spark):
    labeled_files = [("a.pdf", 10, "pdf")] * 20 + [("a.pdf", 10**9, "scan")] * 5
    labeled_files += (
        [("a.dat", 100, "text")] * 6
        + [("a.dat", 10**6, "video")] * 5
        + [("a.dat", 10**6, "trash")] * 9
    )
    expected_types = {
        ("b.PDF", 10**9, None): "pdf",
        ("b.dat", 2 * 10**6, ""): "video",
        ("b.dat", None, None): "text",
        ("b.new", 10**9, None): "scan",
        ("b.new", 0, None): "pdf",
    }
    entries = [
        *expected_types,
        ("no-extension", 1, None),
        ("a.toolong", 1, None),
        *labeled_files,
        ("folder.pdf", 1, None),
    ]
    site = make_site(
        spark,
        xyf_urls=[
            path(file_id, f"/{name}", parent=len(entries) - 1)
            for file_id, (name, _, _) in enumerate(entries)
        ],
        xyf_files=[
            (file_id, size, mime_type)
            for file_id, (_, size, mime_type) in enumerate(entries)
        ],
    )
    predictions_df = predict_missing_mime_type(spark, site)
    assert to_multiset(
        predictions_df.select("file_id", "predicted_type")
    ) == to_multiset(enumerate(expected_types.values()))

    unlabeled_site = make_site(
        spark, xyf_urls=[path(1, "/a.PDF")], xyf_files=[(1, 1, None)]
    )
    assert rows(predict_missing_mime_type(spark, unlabeled_site)) == [
        (1, "pdf", None, None)
    ]


def test_storage_forecast_follows_linear_trend_clamped_at_zero(spark):
    sizes = {
        "1137-UNI00-UP": 100,
        "1147-UNI00-UP": 0,
        "1167-UNI00-UP": 700,
        "1161-UNI00-UP": 5,
    }
    sizes |= {"1141-UNI00-DOWN": 9 * 10**18, "1151-UNI00-DOWN": 10**18}
    site = make_site(
        spark,
        course_main=[course(pk1, course_id) for pk1, course_id in enumerate(sizes)],
        xyf_urls=[
            path(file_id, f"/courses/{course_id}/a")
            for file_id, course_id in enumerate(sizes)
        ],
        xyf_files=[
            (file_id, size or None, "x") for file_id, size in enumerate(sizes.values())
        ],
    )
    coefficients = np.polyfit([13, 14, 16], [100, 0, 700], 1)
    assert to_multiset(forecast_term_storage(spark, site)) == to_multiset(
        [
            ("UP", 7, 3, coefficients[0], 2017, np.polyval(coefficients, 17)),
            ("DOWN", 1, 2, -8e18, 2016, 0.0),
        ]
    )


def test_suggested_rules_allow_only_their_target_url_families(spark):
    expected_suggestions = {
        "/bbcswebdav/courses/c{0}/a/b/c.pdf": ("/bbcswebdav/courses/*", "repair", None),
        "https://unilms.example.edu/webapps/help/page{0}": (
            "/webapps/help/*",
            "add_exemption",
            "/webapps/help/",
        ),
        "/webapps/content/list?course_id=_{0}_1": ("/webapps/content/*", "keep", None),
        "/bbcswebdav/institution/{0}/logo.png": (
            "/bbcswebdav/institution/*",
            "add_safe_substring",
            "/institution/",
        ),
        "tel:555010{0}": ("tel:*", "add_safe_prefix", "tel:"),
        "file:///C:/notes{0}.doc": ("file:*", "add_rule", "local_file"),
        "htp://typo{0}.example/": ("htp:*", "add_rule", "mistyped_scheme"),
        "www.site{0}.example/courses/intro": ("www.*", "add_rule", "missing_scheme"),
        "notes{0}.pdf": ("*", "keep", None),
    }
    items = [
        item(
            n,
            course=n,
            body="".join(anchor(url.format(n)) for url in expected_suggestions),
        )
        for n in range(3)
    ]
    suggestions_df = suggest_link_rules(spark, make_site(spark, course_contents=items))
    assert to_multiset(
        suggestions_df.select("family", "proposal", "value")
    ) == to_multiset(expected_suggestions.values())
    assert set(
        rows(suggestions_df.select("link_count", "url_count", "course_count"))
    ) == {(3, 3, 3)}

    proposed_values = dict(rows(suggestions_df.select("proposal", "value")))
    defaults = LinkRules()
    rules = LinkRules(
        exemptions=(*defaults.exemptions, proposed_values["add_exemption"]),
        safe_prefixes=(*defaults.safe_prefixes, proposed_values["add_safe_prefix"]),
        safe_substrings=(
            *defaults.safe_substrings,
            proposed_values["add_safe_substring"],
        ),
    )
    unflagged_df = classify_links(
        spark, make_site(spark, Policy(links=rules), course_contents=items[:1])
    ).where("NOT flagged")
    assert to_multiset(unflagged_df.select("pos")) == to_multiset([(1,), (3,), (4,)])

    below_threshold_df = suggest_link_rules(
        spark, make_site(spark, course_contents=items), min_courses=4
    )
    assert {row.proposal for row in below_threshold_df.collect()} == {
        "repair",
        "add_rule",
        "keep",
    }
