"""Extract links from HTML documents and classify them. None of these operators shuffle.

`with_links` parses each document into a `links` array column. The other operators consume that
column and drop it from their output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from course_audit.functions.html import links_in, get_link_tag, url_of
from course_audit.functions.urls import is_flagged, classify_url, normalize_url
from course_audit.operators.frames import evaluate_once
from course_audit.policy import LinkRules


def with_links(documents: DataFrame, html: str = "body") -> DataFrame:
    """Add each document's `links` array, with anchors before images. A null document gets an empty array."""
    return documents.withColumn(
        "links", evaluate_once(links_in(F.coalesce(F.col(html), F.lit(""))))
    )


def explode_raw_links(documents: DataFrame) -> DataFrame:
    """Return one row per link, with `pos`, `tag` and the raw `url`."""
    links = documents.select("*", F.posexplode("links").alias("pos", "link"))
    return links.withColumns(
        {"tag": get_link_tag(F.col("link")), "url": url_of(F.col("link"))}
    ).drop("links", "link")


def judged_links(documents: DataFrame, rules: LinkRules) -> DataFrame:
    """Return one row per non-blank link, with `pos`, the normalized `url`, its `rule` and `flagged`."""
    links = explode_raw_links(documents).withColumn(
        "url", evaluate_once(normalize_url(F.col("url"), rules))
    )
    return with_link_rule(links.drop("tag").filter(F.col("url") != ""), rules)


def with_link_rule(links: DataFrame, rules: LinkRules) -> DataFrame:
    """Add `rule` and `flagged` to rows that have a normalized `url`."""
    classified = links.withColumn(
        "rule", evaluate_once(classify_url(F.col("url"), rules))
    )
    return classified.withColumn("flagged", is_flagged(F.col("rule")))


def find_first_hardlinks(
    documents: DataFrame, rules: LinkRules, keep_clean: bool = False
) -> DataFrame:
    """Return the documents that contain a hard link, with the first one as `hardlink`.

    If `keep_clean` is set, the other documents are also returned, with a null `hardlink`.
    """
    first_hardlink = F.slice(extract_hardlink_urls(F.col("links"), rules), 1, 1)
    return documents.withColumn(
        "hardlink",
        F.explode_outer(first_hardlink) if keep_clean else F.explode(first_hardlink),
    ).drop("links")


def with_link_counts(documents: DataFrame, rules: LinkRules) -> DataFrame:
    """Add `link_count`, `flagged_count` and `first_hardlink` to every document, ignoring blank links."""
    return (
        documents.withColumn(
            "urls", evaluate_once(_normalize_urls(F.col("links"), rules))
        )
        .withColumn(
            "hardlinks", evaluate_once(_filter_flagged_urls(F.col("urls"), rules))
        )
        .withColumns(
            {
                "link_count": F.size("urls").cast("long"),
                "flagged_count": F.size("hardlinks").cast("long"),
                "first_hardlink": F.get("hardlinks", 0),
            }
        )
        .drop("links", "urls", "hardlinks")
    )


def classify_link_array(links: Column, rules: LinkRules) -> Column:
    """Classify a document's links as `judged_links` does, but return an array of structs instead of rows."""
    urls = F.transform(
        links,
        lambda link, pos: F.struct(
            pos.alias("pos"), normalize_url(url_of(link), rules).alias("url")
        ),
    )
    non_blank = F.filter(urls, lambda link: link["url"] != "")
    classified = F.transform(
        non_blank, lambda link: link.withField("rule", classify_url(link["url"], rules))
    )
    return F.transform(
        classified, lambda link: link.withField("flagged", is_flagged(link["rule"]))
    )


def extract_hardlink_urls(links: Column, rules: LinkRules) -> Column:
    """Return the normalized URLs of a document's hard links as an array."""
    return _filter_flagged_urls(_normalize_urls(links, rules), rules)


def _normalize_urls(links: Column, rules: LinkRules) -> Column:
    return F.array_remove(
        F.transform(links, lambda link: normalize_url(url_of(link), rules)), ""
    )


def _filter_flagged_urls(urls: Column, rules: LinkRules) -> Column:
    return F.filter(urls, lambda url: is_flagged(classify_url(url, rules)))
