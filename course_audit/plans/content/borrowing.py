"""Cross-term content dependencies, which matter before terms are stored or archived separately.

A parent reference or test link may cross courses, and therefore terms. The referenced item is then *borrowed*.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.courses import NO_TERM
from course_audit.operators.ancestry import AncestorIndex
from course_audit.operators.joins import skew_join
from course_audit.plans.content.assessments import placements
from course_audit.plans.content.tree import get_folder_chains
from course_audit.plans.courses.catalog import course_terms
from course_audit.sources.site import Site, Source, open_site
from course_audit.workspace import materialize


def borrowed_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return, for each term, the items from other terms that it would lose if their `home_term` were archived.

    The `reason` is `test` if the item deploys one of the term's tests. Otherwise it is `ancestor`: the item
    is an ancestor, at any distance, of such an item or of one of the term's own. An item outside all terms
    has the `home_term` `none`. It can be a dependency, but `none` is never reported as a dependent term.
    """
    site = open_site(spark, source)
    return find_cross_term_dependencies(site, materialize(get_item_home_terms(site)))


def get_item_home_terms(site: Site) -> DataFrame:
    """Return `item_pk1`, `parent_pk1` and `home_term` for every item."""
    item_terms = skew_join(site.items, course_terms(site), "course_pk1", "left")
    return item_terms.select(
        "item_pk1", "parent_pk1", F.coalesce("term", F.lit(NO_TERM)).alias("home_term")
    )


def find_cross_term_dependencies(
    site: Site, item_terms: DataFrame, index: AncestorIndex | None = None
) -> DataFrame:
    """Compute `borrowed_items` from `get_item_home_terms` output and an optional index not yet available via the site.

    Traversal starts only where an ancestor chain first leaves a term, so single-term trees are never traversed.
    """

    def filter_cross_term(references: DataFrame) -> DataFrame:
        return skew_join(
            references.filter(F.col("term") != NO_TERM), item_terms, "item_pk1"
        ).filter("term != home_term")

    test_items = skew_join(
        placements(site.spark, site), course_terms(site), "course_pk1"
    ).select("term", "item_pk1")
    cross_term_test_items = materialize(
        filter_cross_term(test_items.distinct()), narrow=True
    )
    parents = item_terms.select("home_term", "parent_pk1").union(
        cross_term_test_items.select("term", "parent_pk1")
    )
    boundary_nodes = filter_cross_term(
        parents.toDF("term", "item_pk1").distinct()
    ).selectExpr("term", "item_pk1 AS node")
    boundary_nodes = materialize(boundary_nodes, narrow=True)

    ancestor_chains = skew_join(
        boundary_nodes,
        (
            index.chains(boundary_nodes)
            if index
            else get_folder_chains(site, boundary_nodes)
        ),
        "node",
    )
    dependencies = (
        ancestor_chains.select(
            "term", F.explode("keys").alias("item_pk1"), F.lit(False).alias("deploys")
        )
        .union(cross_term_test_items.select("term", "item_pk1", F.lit(True)))
        .groupBy("term", "item_pk1")
        .agg(F.when(F.bool_or("deploys"), "test").otherwise("ancestor").alias("reason"))
    )
    return filter_cross_term(dependencies).select(
        "term", "item_pk1", "home_term", "reason"
    )
