"""Merkle trees over text, built from SQL expressions. Compare roots for equality and subtrees to locate edits."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from course_audit.llm.texts import null_to_empty
from course_audit.operators.frames import evaluate_once
from course_audit.operators.joins import anti_join
from course_audit.workspace import materialize

# A paragraph whose hex digest sorts below this value (one in eight) ends its section.
_SECTION_BOUNDARY_THRESHOLD = "2"
# Matches the space after a sentence. The lookbehind runs only after a space matches, which keeps the regex fast.
_SENTENCE_BREAK = " (?<=[.!?] )"


def build_merkle_tree(text: Column | str) -> Column:
    """Build a Merkle tree of the text as a struct of `root` and `sections`.

    Each section has a `digest`, the index of its `first` paragraph and its `paragraphs`. A paragraph is one
    line, with a `digest`, a `length` in code points and its `sentences`, split on a space after `.`, `!` or `?`.
    Sentences are the leaves, each with a SHA-256 `digest` and a `length`, so the unchanged parts of a long
    paragraph still match after an edit.

    Section boundaries are content-defined: a section ends at an empty line or at a paragraph selected by its
    digest. Text without empty lines is therefore still split, and an insertion doesn't shift later boundaries.
    Null is treated as empty text, which is one empty paragraph. Roots are equal if and only if the texts are.
    """

    def build_root(sections: Column) -> Column:
        return F.struct(
            _digest("root", sections["digest"]).alias("root"),
            sections.alias("sections"),
        )

    return _let(
        _let(
            F.transform(F.split(null_to_empty(text), "\n"), _build_paragraph_node),
            _build_sections,
        ),
        build_root,
    )


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add the Merkle `tree` of each row's `text`, and its root digest as `fingerprint`.

    Rows are processed independently, and null text is treated as empty. Existing `tree` and `fingerprint`
    columns are overwritten; other columns pass through. Empty input produces empty output.
    """
    return documents.withColumn("tree", build_merkle_tree("text")).withColumn(
        "fingerprint", F.col("tree.root")
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted overlap of two trees' distinct sentences. Only equal roots score 1."""

    def get_leaf_keys(root: Column) -> Column:
        # Encode leaves as strings so the intersection uses hashing; structs would be compared pairwise.
        sentences = F.flatten(F.flatten(root["sections"]["paragraphs"])["sentences"])
        return F.array_distinct(
            F.transform(
                sentences, lambda leaf: F.concat_ws(":", leaf["length"], leaf["digest"])
            )
        )

    def sum_lengths(leaf_keys: Column) -> Column:
        lengths = F.transform(
            leaf_keys, lambda key: F.substring_index(key, ":", 1).cast("int")
        )
        return F.aggregate(
            lengths, F.lit(0.0), lambda acc, length: acc + length + len(" ")
        )

    def dice_score(left: Column, right: Column) -> Column:
        return (
            2
            * sum_lengths(F.array_intersect(left, right))
            / (sum_lengths(left) + sum_lengths(right) + 1)
        )

    overlap = _let(
        get_leaf_keys(tree),
        lambda left: _let(get_leaf_keys(other), lambda right: dice_score(left, right)),
    )
    return F.when(tree["root"] == other["root"], 1.0).otherwise(overlap)


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the paragraphs added or removed between two versions of each document.

    Both inputs need `doc_id` and `tree`. Output rows have `doc_id`, `change` (`removed` or `added`), and the
    zero-based `section` and `paragraph` and the `length` in the version that contains the paragraph. Only
    subtrees that differ are expanded. Moved paragraphs are not reported. If a document exists on one side only,
    all its paragraphs are reported. `doc_id` matching is null-safe, and rows with a duplicate id are each
    compared with all rows for that id on the other side.
    """
    return _union_changes(_diff_paragraphs(before, after), "twig.length")


def locate_sentence_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Like `locate_edits`, but return each changed sentence with its zero-based `sentence` index and `length`."""
    sentences = [
        df.select(
            "doc_id",
            "section",
            "paragraph",
            F.posexplode("twig.sentences").alias("sentence", "leaf"),
        )
        for df in _diff_paragraphs(before, after)
    ]
    return _union_changes(
        _find_unmatched_rows(sentences, "leaf.digest"), "sentence", "leaf.length"
    )


def _diff_paragraphs(before: DataFrame, after: DataFrame) -> list[DataFrame]:
    changed = _find_unmatched_rows(
        [df.select("doc_id", "tree") for df in (before, after)], "tree.root"
    )
    sections = [
        df.select("doc_id", F.posexplode("tree.sections").alias("section", "branch"))
        for df in changed
    ]
    exploded = [
        df.select("*", F.posexplode("branch.paragraphs").alias("place", "twig"))
        for df in _find_unmatched_rows(sections, "branch.digest")
    ]
    paragraphs = [
        df.selectExpr("doc_id", "section", "branch.first + place AS paragraph", "twig")
        for df in exploded
    ]
    return _find_unmatched_rows(paragraphs, "twig.digest")


def _union_changes(dfs: list[DataFrame], *extra_cols: str) -> DataFrame:
    removed, added = (
        df.selectExpr(
            "doc_id", f"'{change}' AS change", "section", "paragraph", *extra_cols
        )
        for change, df in zip(("removed", "added"), dfs, strict=True)
    )
    return removed.unionByName(added)


def _find_unmatched_rows(dfs: list[DataFrame], digest_col: str) -> list[DataFrame]:
    """Anti-join two DataFrames in both directions on `doc_id` and `digest_col`."""
    left, right = (
        df.withColumn("node", evaluate_once(F.struct("doc_id", digest_col)))
        for df in dfs
    )
    return [
        materialize(anti_join(df, other, "node"))
        for df, other in ((left, right), (right, left))
    ]


def _build_paragraph_node(line: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return F.struct(
            _digest("sentence", sentence).alias("digest"),
            F.length(sentence).alias("length"),
        )

    def build_paragraph(leaves: Column) -> Column:
        digest = _digest("paragraph", leaves["digest"])
        return F.struct(
            digest.alias("digest"),
            F.length(line).alias("length"),
            leaves.alias("sentences"),
        )

    return _let(
        F.transform(F.split(line, _SENTENCE_BREAK), build_leaf), build_paragraph
    )


def _build_sections(paragraphs: Column) -> Column:
    def is_section_end(end: Column) -> Column:
        last = paragraphs[end - 1]
        return (
            (end == F.size(paragraphs))
            | (last["length"] == 0)
            | (last["digest"] < _SECTION_BOUNDARY_THRESHOLD)
        )

    def build_section(start: Column, end: Column) -> Column:
        children = F.slice(paragraphs, start + 1, end - start)
        digest = _digest("section", children["digest"])
        return F.struct(
            digest.alias("digest"), start.alias("first"), children.alias("paragraphs")
        )

    def split_sections(ends: Column) -> Column:
        return F.transform(
            ends,
            lambda end, i: build_section(F.coalesce(F.get(ends, i - 1), F.lit(0)), end),
        )

    return _let(
        F.filter(F.sequence(F.lit(1), F.size(paragraphs)), is_section_end),
        split_sections,
    )


def _digest(level: str, content: Column) -> Column:
    """Hash a text or an array of digests. The `level` prefix prevents collisions between leaves and inner nodes."""
    return F.sha2(F.concat_ws(":", F.lit(level), content), 256)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
