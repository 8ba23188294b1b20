"""Tests for link extraction and URL rewriting. The malformed HTML below is synthetic test data."""

import html
from html.entities import html5
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from course_audit.functions.entities import decode_entities
from course_audit.functions.html import (
    links_in,
    replace_urls,
    get_link_tag,
    url_of,
    urls_by_tag,
)
from course_audit.operators.frames import create_small_df
from course_audit.plans.links.extraction import extract_links
from tests.support import to_multiset, evaluate, parse_reference_links

CASES = {
    '<img src="i.png"><a href="b.pdf">x</a><a href="a.pdf">': [
        ("a", "b.pdf"),
        ("a", "a.pdf"),
        ("img", "i.png"),
    ],
    "<A HREF='Up.htm'><ImG\nSrC = bare.png />": [("a", "Up.htm"), ("img", "bare.png")],
    "<img src=a.png/>": [("img", "a.png/")],
    '<a href="x"><a href="x">': [("a", "x"), ("a", "x")],
    '<a href="first" title="t" href="last" id=1>': [("a", "last")],
    '<a href="first" href>': [("a", "")],
    '<a href title="t"><a href=><a href="">': [("a", ""), ("a", ""), ("a", "")],
    '<a name="n"><a src="s"><img href="h"><a data-href="d"><a hreflang="en"><a>': [],
    '<a src="s" href="h"><img href="h" src="s" srcset="t">': [("a", "h"), ("img", "s")],
    '<a title="a > b" href="x"><a title=" href=no" href=" it\'s ">': [
        ("a", "x"),
        ("a", " it's "),
    ],
    '<a href=x"y><a/href="z"id="1">': [("a", 'x"y'), ("a", "z")],
    '<area href="x"><abbr href="x"><image src="x"><link href="x"><iframe src="x">': [],
    '&lt;a href="x"&gt; <p title=\'<a href="x">\'> </a href="x"> < a href="x">': [],
    '<!-- <a href="x"> --><!--><a href="y"><!-- <a href="z">': [("a", "y")],
    '<script>"</p><a href=x>"</scripts></SCRIPT ><a href="y"><style media="a>b"><a href="z">': [
        ("a", "y")
    ],
    '<!DOCTYPE html><?xml version="1"?>1 < 2 <<a href="x">': [("a", "x")],
    '<a href="whole"><a href="cut': [("a", "whole")],
    '<a href="cut"': [],
    '<a href="cut>text<b>': [],
    '<a href="?a=1&amp;b=2&c=3&copy=4&amp;amp;&#39;&#x1F4DA;&eacute;">': [
        ("a", "?a=1&b=2&c=3&copy=4&amp;'📚é")
    ],
    "plain text": [],
    "": [],
}


def extract_tags_and_urls(spark, texts):
    def to_tag_url_pairs(html_col):
        return F.transform(
            links_in(html_col), lambda link: F.struct(get_link_tag(link), url_of(link))
        )

    return [
        [tuple(link) for link in links]
        for links in evaluate(spark, to_tag_url_pairs, texts)
    ]


def random_document(rng):
    def make_attribute():
        name = rng.choice(["href", "HREF", "src", "Src", "title", "data-href"])
        fragments = ["a", "É", "📚", "/", "=", "&amp;", "&#65;", "%20", "href"]
        value = "".join(rng.choices(fragments, k=rng.randint(1, 4)))
        padding = rng.choice(["", " ", ">", "\n", "<a href=x>"])
        raw_value = rng.choice(
            [f'"{value}{padding}\'"', f"'{padding}{value}'", "v" + value, '""']
        )
        return name + rng.choice(
            ["", f"={raw_value}", f"={raw_value}", f" =\t{raw_value}"]
        )

    def make_tag():
        name = rng.choice(["a", "a", "A", "img", "IMG", "p", "article"])
        attributes = "".join(
            rng.choice(" \n") + make_attribute() for _ in range(rng.randrange(4))
        )
        return f"<{name}{attributes}{rng.choice(['>', ' >', ' />'])}"

    templates = [
        *["{}"] * 6,
        "text {}",
        "{}</a>",
        "1 < 2 {}",
        "<!-- {} -->",
        "<script>{}</script>",
        "<style>{}</style>",
    ]
    return "".join(
        rng.choice(templates).format(make_tag()) for _ in range(rng.randrange(8))
    )


def test_link_extraction_edge_cases(spark):
    assert dict(zip(CASES, extract_tags_and_urls(spark, CASES))) == CASES


def test_random_html_matches_reference_parser(spark):
    rng = Random(1)
    texts = [random_document(rng) for _ in range(2000)]
    assert extract_tags_and_urls(spark, texts) == [
        parse_reference_links(text) for text in texts
    ]


def test_sample_bodies_match_reference_parser(spark, data_dir):
    items = pq.read_table(data_dir / "sf0.01" / "course_contents.parquet").to_pylist()
    expected = [
        (item["pk1"], pos, *link)
        for item in items
        for pos, link in enumerate(parse_reference_links(item["main_data"] or ""))
    ]
    assert to_multiset(extract_links(spark, data_dir / "sf0.01")) == to_multiset(
        expected
    )


def test_large_and_pathological_inputs_are_fully_parsed(spark):
    sentinel_link = '<a href="last">'
    repetitions = 200_000
    texts = [
        "<p>text</p>" * repetitions + sentinel_link,
        "<" * repetitions + sentinel_link,
        "<a " + "x=y " * repetitions + 'href="last">',
        "<a " + "href=y " * repetitions + 'href="last">',
        "<!--" + "-" * repetitions + ">" + sentinel_link,
        '<img src="data:' + "A&" * repetitions + '">' + sentinel_link,
        sentinel_link + "<a b" + " " * repetitions,
        sentinel_link + '<a href="' * repetitions,
        sentinel_link + "<!--" * repetitions,
        sentinel_link + "<script>" * repetitions,
    ]
    assert [links[0] for links in extract_tags_and_urls(spark, texts)] == [
        ("a", "last")
    ] * len(texts)


def test_decodes_all_named_entities(spark):
    assert evaluate(spark, decode_entities, [f"&{name} " for name in html5]) == [
        f"{text} " for text in html5.values()
    ]


def test_numeric_entity_decoding_matches_html_unescape(spark):
    code_points = [
        0,
        9,
        38,
        65,
        *range(128, 161),
        0xD7FF,
        0xD800,
        0xDFFF,
        0xFEFF,
        0x1F4DA,
        0x110000,
        10**30,
    ]
    entities = [
        template.format(code_point)
        for code_point in code_points
        for template in ("&#{};", "&#00{}", "&#x{:x};", "&#X0{:X}!")
    ]
    assert evaluate(spark, decode_entities, entities) == [
        html.unescape(text) for text in entities
    ]


def test_invalid_entities_are_left_unchanged(spark):
    texts = [
        "a&b",
        "&",
        "&&;",
        "&#;",
        "&#x;",
        "&nosuchname;",
        "?x=1&copy=2",
        "&copyright",
        "&notit;",
    ]
    assert evaluate(spark, decode_entities, texts) == texts


def test_replace_urls_changes_only_selected_urls(spark):
    template = (
        "📚 old <!-- <a href=old> --><a name=n><A href='old' HREF = '{}' title=\"href='old'\">"
        '<a href="old"><img alt=old src={} /><a href="{}">&nbsp;<a href="old'
    )
    document_df = create_small_df(
        spark, [(template.format("old", "old", " o&amp;ld "),)], "body string"
    )
    new_urls = F.create_map(*map(F.lit, [4, "$1\\", 1, "one", 3, "three"]))
    assert document_df.select(replace_urls(F.col("body"), new_urls)).first()[
        0
    ] == template.format("one", "three", "$1\\")


def test_replace_urls_preserves_other_links_in_random_html(spark):
    rng = Random(2)
    texts = [random_document(rng) for _ in range(500)]

    def replace_alternate_urls(html_col):
        entries = F.transform(
            urls_by_tag(html_col),
            lambda url, i: F.struct(i, F.when((i % 2 == 0) & (url != ""), "new")),
        )
        return urls_by_tag(replace_urls(html_col, F.map_from_entries(entries)))

    original_urls = evaluate(spark, urls_by_tag, texts)
    expected = [
        ["new" if url and i % 2 == 0 else url for i, url in enumerate(urls)]
        for urls in original_urls
    ]
    assert evaluate(spark, replace_alternate_urls, texts) == expected
    assert (
        evaluate(
            spark,
            lambda html_col: replace_urls(
                html_col, F.create_map().cast("map<int,string>")
            ),
            texts,
        )
        == texts
    )
