"""For each set, find the earlier set with the largest weighted overlap, without comparing all pairs.

Sets are rows of `owner`, `element` and the element's positive `weight`. "Earlier" means a lower `owner` value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from course_audit.operators.frames import evaluate_once, union_all
from course_audit.operators.joins import fan_out, skew_join
from course_audit.workspace import materialize

# Number of a set's most frequent elements that form its tail. Every subset of the tail is looked up.
TAIL_LENGTH = 6

_QUERY_KEYS = ["owner", "inclusive"]


def set_digest(member: Column | str) -> Column:
    """Aggregate distinct members into an order-independent 128-bit hash."""
    return F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), member)).alias(half)
            for half in ("low", "high")
        )
    )


def compute_overlap_weights(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the distinct `pairs` whose `owner` and `other` sets intersect, with their total `shared` weight."""
    owner_elements = skew_join(
        pairs.distinct(), sets.select("owner", "element", "weight"), "owner"
    )
    shared_elements = skew_join(
        owner_elements,
        sets.selectExpr("owner AS other", "element"),
        ["other", "element"],
        "left_semi",
    )
    return shared_elements.groupBy(*pairs.columns).agg(F.sum("weight").alias("shared"))


def find_best_earlier_overlap(
    queries: DataFrame, sets: DataFrame, tail_length: int = TAIL_LENGTH
) -> DataFrame:
    """For each `owner` in `queries`, find the earlier `other` with the most `shared` weight; ties go to the earliest.

    If the query is `inclusive`, the owner may match itself. Queries with no overlap are omitted.

    Joining on frequent elements would produce too many pairs. But two sets that overlap only in their tails
    share a tail subset, and each subset needs only its earliest owner. That gives an initial best match.
    Candidate pairs are then generated only for elements outside at least one of the two tails, and only if
    that element together with all more frequent ones could still improve on the initial match.
    """
    ranked = materialize(_rank_elements(sets, tail_length))
    is_eligible = F.expr("other < owner OR inclusive AND other = owner")
    query_elements = (
        skew_join(ranked, queries, "owner")
        .withColumnRenamed("earliest", "other")
        .filter(is_eligible)
    )

    tail_matches = skew_join(_match_tail_subsets(ranked), queries, "owner").filter(
        is_eligible
    )
    initial_candidates = [
        _select_best_matches(
            tail_matches.unionByName(
                query_elements.selectExpr(*_QUERY_KEYS, "other", "weight AS shared")
            )
        ),
        # Heuristic: a copied set's rarest inherited element usually comes from the same set as all the others.
        _select_best_matches(
            query_elements.selectExpr(*_QUERY_KEYS, "other", "reach AS shared")
        ),
        queries.filter("inclusive").withColumn("other", F.col("owner")),
    ]
    initial_matches = materialize(
        _select_best_matches(
            compute_overlap_weights(
                union_all(
                    df.select(*_QUERY_KEYS, "other") for df in initial_candidates
                ),
                ranked,
            )
        )
    )

    lower_bounds = initial_matches.selectExpr(*_QUERY_KEYS, "other AS rival", "shared")
    may_improve = (
        "reach > weight AND (reach > shared OR reach = shared AND other < rival)"
    )
    probes = skew_join(query_elements, lower_bounds, _QUERY_KEYS).filter(may_improve)
    # A tail element joins only to sets that have it outside their tails; any other joins to all sets that have it.
    probes = probes.withColumn(
        "meets_tails",
        F.explode(F.expr("if(in_tail, array(false), array(false, true))")),
    )
    pairs = fan_out(
        probes.selectExpr(
            *_QUERY_KEYS, "shared", "struct(element, meets_tails AS in_tail) AS meeting"
        ),
        ranked.selectExpr(
            "owner AS other", "reach", "struct(element, in_tail) AS meeting"
        ),
        "meeting",
    )
    candidate_pairs = pairs.filter(
        is_eligible & (F.col("reach") >= F.col("shared"))
    ).select(*_QUERY_KEYS, "other")
    return _select_best_matches(
        initial_matches.unionByName(compute_overlap_weights(candidate_pairs, ranked))
    )


def _rank_elements(sets: DataFrame, tail_length: int) -> DataFrame:
    """Add each element's `earliest` owner, its `in_tail` flag and its `reach`.

    `reach` is the cumulative weight of the element and the set's more frequent elements. It is an upper
    bound on the overlap with any set that shares no rarer element.
    """
    element_stats = sets.groupBy("element").agg(
        F.count("*").alias("holders"), F.min("owner").alias("earliest")
    )
    frequency_window = Window.partitionBy("owner").orderBy(F.desc("holders"), "element")
    return skew_join(sets, element_stats, "element").withColumns(
        {
            "in_tail": F.row_number().over(frequency_window) <= tail_length,
            "reach": F.sum("weight").over(frequency_window),
        }
    )


def _match_tail_subsets(ranked: DataFrame) -> DataFrame:
    """For each subset of each `owner`'s tail, return its `shared` weight and the earliest `other` tail containing it."""
    tail = F.sort_array(F.collect_list(F.struct("element", "weight")))
    subsets = (
        ranked.filter("in_tail")
        .groupBy("owner")
        .agg(tail.alias("tail"))
        .withColumn(
            "choice", F.explode(F.expr("sequence(1, shiftleft(1, size(tail)) - 1)"))
        )
        .withColumn(
            "chosen",
            evaluate_once(F.filter("tail", lambda _, i: F.bit_get("choice", i) == 1)),
        )
        .selectExpr(
            "owner",
            "chosen.element AS subset",
            "aggregate(chosen.weight, 0L, (a, b) -> a + b) AS shared",
        )
    )
    return skew_join(
        subsets, subsets.groupBy("subset").agg(F.min("owner").alias("other")), "subset"
    ).drop("subset")


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best_other = F.min_by("other", F.struct(-F.col("shared"), "other")).alias("other")
    return matches.groupBy(*_QUERY_KEYS).agg(
        best_other, F.max("shared").alias("shared")
    )
