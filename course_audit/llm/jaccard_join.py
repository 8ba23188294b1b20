"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles."""

from collections.abc import Callable
from functools import cached_property, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from course_audit.llm.hashing import is_duplicated, build_shingle_sets
from course_audit.llm.partenum import PartEnum, SimilarityVerifier
from course_audit.llm.tasks import Columns, map_batches, map_groups, iter_rows
from course_audit.llm.texts import to_utf8
from course_audit.operators.frames import get_shuffle_partitions
from course_audit.operators.graphs import connected_components
from course_audit.operators.joins import (
    semi_join,
    skew_join,
    split_by_key_bitmap,
    prefiltered_anti_join,
)
from course_audit.workspace import materialize

# Signatures are matched in shards, each covering roughly this many shingles.
SHINGLES_PER_SHARD = 1_000_000
# Per-document overhead added to the text size, which caps the number of documents in a tile.
DOCUMENT_BYTES = 1024
# Hashing needs about 20x the memory of the input text, so a tile's texts are hashed in small batches.
_TEXTS_PER_CALL = 128
# Bit flags for a block's kind, and the number of kinds. Blocks that share a flag need not be compared.
_CORE, _PADDED, _KINDS = 1, 2, 4


class JaccardJoin:
    """Link documents whose `shingle_words`-word shingle sets have a Jaccard similarity of at least `threshold`.

    1. Group documents with identical shingle sets and keep one representative per group.
    2. Compute PartEnum signatures for the representatives and drop the signatures that are not shared.
    3. Take the smallest `doc_id` with each signature as its pivot. Documents with any signature of the same
       pivot form a neighbourhood, so every similar pair shares a neighbourhood and no candidate pairs are
       enumerated. Heavily overlapping neighbourhoods are merged.
    4. Verify each neighbourhood in a single task, or split it into tiles if its text exceeds `tile_bytes`.

    Text is ASCII-lowercased and split on ASCII whitespace, and shingles are compared by 64-bit hash. A text
    with fewer than `shingle_words` words has a single shingle. Rows with null text, no words or a null
    `doc_id` are never linked. Rows that share a `doc_id` are treated as one document, which can be linked
    through any of its texts. Only `doc_id` and `text` are read, and empty input returns empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        tile_bytes: int = 2**23,
    ):
        if shingle_words < 1:
            raise ValueError("a shingle needs at least one word")
        self._texts = documents.select(
            F.col("doc_id").cast("long"), to_utf8("text").alias("text")
        )
        self._width = shingle_words
        self._scheme = PartEnum(threshold)
        self._tile_bytes = tile_bytes

    @cached_property
    def membership(self) -> DataFrame:
        """Each input row's `doc_id`, `n_shingles` and `representative_id` (smallest ID with the same shingle set)."""
        fingerprint_batch = partial(_fingerprint_shingle_sets, self._width)
        schema = "doc_id long, n_shingles long, set_key binary"
        fingerprints = materialize(
            map_batches(self._texts, fingerprint_batch, schema), narrow=True
        )
        duplicate_groups = (
            fingerprints.filter("n_shingles > 0")
            .groupBy("set_key")
            .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
            .filter("first_id < last_id")
        )
        representative = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")
        )
        members = skew_join(
            fingerprints, duplicate_groups, "set_key", "left"
        ).withColumn("representative_id", representative)
        return materialize(
            members.select("doc_id", "n_shingles", "representative_id"), narrow=True
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives as `left_id` < `right_id`, `n_common` and `n_union`."""
        schema = "left_id long, right_id long, n_common long, n_union long"
        singletons = self._crowded.withColumn("component_id", F.col("doc_id"))
        tiles = self._sweep_tiles().unionByName(self._closing_tiles(singletons))
        return (
            self._verify(tiles, _find_similar_pairs_in_tile, schema)
            .filter("left_id < right_id")
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return each input row's `doc_id`, `n_shingles` and `component_id` (smallest ID in its connected component).

        Unlike `links`, this scales linearly with the size of a near-duplicate cluster.
        """
        schema = "head long, tail long"
        duplicate_edges = self.membership.selectExpr(
            "representative_id AS head", "doc_id AS tail"
        )
        components = connected_components(
            duplicate_edges.unionByName(
                self._verify(self._sweep_tiles(), _find_spanning_edges_in_tile, schema)
            )
        )
        if not self._crowded.isEmpty():
            components = materialize(components, narrow=True)
            tiles = self._closing_tiles(_with_component_id(self._crowded, components))
            additional_edges = self._verify(tiles, _find_spanning_edges_in_tile, schema)
            components = connected_components(
                components.toDF("tail", "head").unionByName(additional_edges)
            )
        return _with_component_id(self.membership.drop("representative_id"), components)

    @cached_property
    def _neighbours(self) -> DataFrame:
        """One (`pivot`, `doc_id`) row per neighbourhood member, including the pivot itself."""
        by_document = self.membership.groupBy("doc_id").agg(
            F.max("representative_id").alias("representative_id")
        )
        duplicates = materialize(
            by_document.filter("representative_id < doc_id"), narrow=True
        )
        representatives = prefiltered_anti_join(
            self._texts.filter("doc_id IS NOT NULL"), duplicates, "doc_id"
        )
        total_shingles = self.membership.agg(F.sum("n_shingles")).first()[0] or 0
        shards = max(
            total_shingles // SHINGLES_PER_SHARD,
            4 * get_shuffle_partitions(representatives),
        )

        shard_batch = partial(_shard_signatures, self._width, self._scheme, shards)
        sharded_signatures = map_batches(
            representatives,
            shard_batch,
            "shard long, signatures array<long>, doc_ids array<long>",
        )
        matched = map_groups(
            sharded_signatures,
            ["shard"],
            _find_shared_signatures,
            "signature long, doc_id long",
        )
        shared = materialize(matched, narrow=True)
        pivots = shared.groupBy("signature").agg(F.min("doc_id").alias("pivot"))
        return materialize(
            skew_join(shared, pivots, "signature").select("pivot", "doc_id").distinct(),
            narrow=True,
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """The `doc_id`, `text` and `weight` of each document that belongs to a neighbourhood."""
        prefiltered, _ = split_by_key_bitmap(self._texts, self._neighbours, "doc_id")
        texts = semi_join(prefiltered, self._neighbours, "doc_id").distinct()
        weight = F.octet_length("text").cast("long") + DOCUMENT_BYTES
        return materialize(texts.withColumn("weight", weight))

    @cached_property
    def _members(self) -> DataFrame:
        """Neighbourhood members with their `weight` and the number of `blocks` their neighbourhood needs."""
        weights = self._candidates.groupBy("doc_id").agg(
            F.sum("weight").alias("weight")
        )
        weighted_members = _merge_neighbourhoods(
            materialize(skew_join(self._neighbours, weights, "doc_id"), narrow=True)
        )
        block_counts = weighted_members.groupBy("pivot").agg(
            self._blocks("weight").alias("blocks")
        )
        return materialize(
            skew_join(weighted_members, block_counts, "pivot"), narrow=True
        )

    @property
    def _crowded(self) -> DataFrame:
        return self._members.filter("blocks > 1").drop("blocks")

    def _blocks(self, weight: Column | str) -> Column:
        return F.ceil(F.coalesce(F.sum(weight), F.lit(0)) / self._tile_bytes)

    def _sweep_tiles(self) -> DataFrame:
        """Build the first-pass tiles, using a single `tile` for each neighbourhood that fits in one.

        Each member of an oversized neighbourhood is hashed to up to two tiles. These tiles overlap enough
        to connect a large near-duplicate cluster at linear cost.
        """
        block_ids = [
            F.pmod(F.xxhash64("pivot", "doc_id", F.lit(seed)), 2 * F.col("blocks") - 1)
            for seed in range(2)
        ]
        assigned = self._members.withColumn(
            "block", F.explode(F.array_distinct(F.array(*block_ids)))
        )
        return assigned.select(F.array("pivot", "block").alias("tile"), "doc_id")

    def _closing_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that cover every potentially similar pair of neighbours with different `component_id`s.

        A neighbourhood's core is its largest component by weight. Core members need not be compared with each
        other, and neither do padded documents, such as short texts following a long template. Members are
        therefore split into blocks by these two flags, and only block pairs that share neither flag get a tile.
        """
        members = self._may_link_outside(members)
        cores = (
            members.groupBy("pivot", "component_id")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("pivot")
            .agg(
                F.max(F.struct("weight", "component_id"))["component_id"].alias(
                    "core_id"
                )
            )
        )
        flags = _CORE * (F.col("component_id") == F.col("core_id")).cast(
            "int"
        ) + _PADDED * F.col("padded").cast("int")
        members = skew_join(members, cores, "pivot").withColumn("kind", flags)
        kind = F.col("kind")
        block_counts = F.array(
            *(
                self._blocks(F.when(kind == block_kind, F.col("weight")))
                for block_kind in range(_KINDS)
            )
        )
        own_block = F.pmod(F.xxhash64("doc_id"), F.col("counts")[kind]) * _KINDS + kind
        other_block = F.col("block") * _KINDS + F.col("other")
        return (
            skew_join(
                members,
                members.groupBy("pivot").agg(block_counts.alias("counts")),
                "pivot",
            )
            .select("*", F.posexplode("counts").alias("other", "blocks"))
            .filter("kind & other = 0 AND blocks > 0")
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(
                F.array(
                    "pivot",
                    F.least(own_block, other_block),
                    F.greatest(own_block, other_block),
                ).alias("tile"),
                "doc_id",
            )
        )

    def _may_link_outside(self, members: DataFrame) -> DataFrame:
        """Return the members that could be similar to a neighbour in another component, with a `padded` flag.

        A shingle is private if no other component contains it, so it can only enlarge the union of a
        cross-component pair. This limits how many private shingles a document's match can have (`room`).
        A document is padded if its own private shingle count exceeds that limit. In a similar pair, the
        document with fewer private shingles is never padded.
        """
        texts = skew_join(
            self._candidates,
            members.select("doc_id", "component_id").distinct(),
            "doc_id",
        )
        schema = "doc_id long, component_id long, size long, shingle long"
        shingles = map_batches(
            texts.select("doc_id", "component_id", "text"),
            partial(_explode_shingles, self._width),
            schema,
        )
        shingles = materialize(shingles)
        shingle_flags = shingles.groupBy("shingle").agg(
            (F.min("component_id") < F.max("component_id")).alias("crosses")
        )
        shared_counts = (
            skew_join(shingles, shingle_flags.filter("crosses"), "shingle", "left_semi")
            .groupBy("doc_id", "size")
            .count()
        )
        limits = shared_counts.groupBy("doc_id").agg(
            F.min(F.col("size") - F.col("count")).alias("private"),
            F.max(self._scheme.max_union(F.col("count")) - F.col("size")).alias("room"),
        )
        members = materialize(
            skew_join(members, limits.filter("room >= 0"), "doc_id"), narrow=True
        )
        min_private_counts = (
            members.filter("private <= room")
            .groupBy("pivot")
            .agg(F.min("private").alias("fewest"))
        )
        candidates = skew_join(members, min_private_counts, "pivot").filter(
            "room >= fewest"
        )
        candidates = candidates.selectExpr(
            "pivot", "doc_id", "component_id", "weight", "private > room AS padded"
        )
        return materialize(candidates, narrow=True)

    def _verify(
        self, tiles: DataFrame, verify_tile: Callable[..., Columns], schema: str
    ) -> DataFrame:
        texts = skew_join(tiles, self._candidates, "doc_id").select(
            "tile", "doc_id", "text"
        )
        return map_groups(
            texts, ["tile"], partial(verify_tile, self._width, self._scheme), schema
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the rows with the smallest `doc_id` in each near-duplicate cluster, with all their columns.

    Rows that `JaccardJoin` does not link to any document are always kept.
    """
    components = JaccardJoin(documents, shingle_words, threshold).components()
    return prefiltered_anti_join(
        documents,
        materialize(components.filter("component_id < doc_id"), narrow=True),
        "doc_id",
    )


def _merge_neighbourhoods(members: DataFrame) -> DataFrame:
    """Merge heavily overlapping neighbourhoods under one `pivot` to avoid comparing the same pairs repeatedly.

    Each document votes by weight for its largest neighbourhood (`home`), and each neighbourhood is assigned to
    the `region` that gets the most votes from its members. Neighbourhoods in the same region are merged unless
    that would increase the number of pairs to compare.
    """
    sizes = members.groupBy("pivot").agg(F.sum("weight").alias("size"))
    largest_by_doc = (
        skew_join(members, sizes, "pivot")
        .groupBy("doc_id")
        .agg(F.max(F.struct("size", "pivot")).alias("home"))
    )
    votes = (
        skew_join(members, largest_by_doc, "doc_id")
        .groupBy("pivot", F.col("home.pivot").alias("region"))
        .sum("weight")
    )
    top_region = F.max(F.struct("sum(weight)", "region"))["region"].alias("region")
    regions = materialize(
        votes.groupBy("pivot").agg(top_region, F.sum("sum(weight)").alias("size")),
        narrow=True,
    )

    members = skew_join(members, regions.drop("size"), "pivot")
    unmerged_cost = regions.groupBy("region").agg(
        F.sum(F.pow("size", 2)).alias("pairs_apart")
    )
    merged_cost = (
        members.drop("pivot")
        .distinct()
        .groupBy("region")
        .agg(F.pow(F.sum("weight"), 2).alias("pairs"))
    )
    with_costs = skew_join(members, unmerged_cost.join(merged_cost, "region"), "region")
    merged = with_costs.selectExpr(
        "if(pairs <= pairs_apart, region, pivot) AS pivot", "doc_id", "weight"
    )
    return materialize(merged.distinct(), narrow=True)


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(df, components.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _fingerprint_shingle_sets(
    width: int, doc_ids: pa.Array, texts: pa.Array
) -> Columns:
    shingle_sets = build_shingle_sets(texts.to_pylist(), width)
    return (
        doc_ids,
        [len(shingles) for shingles in shingle_sets],
        [xxh3_128_digest(shingles) for shingles in shingle_sets],
    )


def _explode_shingles(
    width: int, doc_ids: pa.Array, component_ids: pa.Array, texts: pa.Array
) -> Columns:
    shingle_sets = build_shingle_sets(texts.to_pylist(), width)
    sizes = [len(shingles) for shingles in shingle_sets]
    repeated_columns = (
        np.repeat(column, sizes)
        for column in (doc_ids.to_numpy(), component_ids.to_numpy(), sizes)
    )
    return *repeated_columns, np.concatenate(shingle_sets).view(np.int64)


def _shard_signatures(
    width: int, scheme: PartEnum, shards: int, doc_ids: pa.Array, texts: pa.Array
) -> Columns:
    """Compute a batch's signatures and return them with their document IDs, as one row per shard.

    Only one document per signature is sent to that signature's own shard. A signature that repeats within
    the batch is detected as shared on any shard, so all its documents are also sent together to a salted
    shard that varies by batch.
    """
    signatures_by_doc = [
        scheme.signatures(shingles)
        for shingles in build_shingle_sets(texts.to_pylist(), width)
    ]
    signatures = np.concatenate(signatures_by_doc).view(np.int64)
    signature_doc_ids = np.repeat(
        doc_ids.to_numpy(),
        [len(doc_signatures) for doc_signatures in signatures_by_doc],
    )
    is_repeated = is_duplicated(signatures)
    repeated_idx = np.flatnonzero(is_repeated)
    _, first_idx, inverse_idx = np.unique(
        signatures[repeated_idx], return_index=True, return_inverse=True
    )
    distinct_idx = np.concatenate(
        (np.flatnonzero(~is_repeated), repeated_idx[first_idx])
    )
    shard_ids = (
        np.concatenate(
            (
                signatures[distinct_idx],
                signatures[repeated_idx]
                ^ signature_doc_ids[repeated_idx[first_idx]][inverse_idx],
            )
        )
        % shards
    )
    shard_order = shard_ids.argsort()
    output_idx = np.concatenate((distinct_idx, repeated_idx))[shard_order]
    starts = np.flatnonzero(np.diff(shard_ids[shard_order], prepend=-1))
    offsets = np.append(starts, len(output_idx)).astype(np.int32)
    return shard_ids[shard_order[starts]], *(
        pa.ListArray.from_arrays(offsets, x[output_idx])
        for x in (signatures, signature_doc_ids)
    )


def _find_shared_signatures(signatures: pa.ListArray, doc_ids: pa.ListArray) -> Columns:
    signatures = signatures.flatten().to_numpy()
    signature_doc_ids = doc_ids.flatten().to_numpy()
    is_shared = is_duplicated(signatures)
    return signatures[is_shared], signature_doc_ids[is_shared]


def _build_tile_verifier(
    width: int, scheme: PartEnum, doc_ids: pa.Array, texts: pa.Array
) -> tuple[tuple[int, ...], SimilarityVerifier]:
    ids, ordered_texts = zip(*sorted(iter_rows(doc_ids, texts)), strict=True)
    shingle_batches = (
        build_shingle_sets(batch, width)
        for batch in batched(ordered_texts, _TEXTS_PER_CALL)
    )
    return ids, SimilarityVerifier(scheme, list(chain.from_iterable(shingle_batches)))


def _find_spanning_edges_in_tile(
    width: int, scheme: PartEnum, doc_ids: pa.Array, texts: pa.Array
) -> Columns:
    ids, verifier = _build_tile_verifier(width, scheme, doc_ids, texts)
    return zip(*((ids[head], ids[tail]) for head, tail in verifier.ties()))


def _find_similar_pairs_in_tile(
    width: int, scheme: PartEnum, doc_ids: pa.Array, texts: pa.Array
) -> Columns:
    ids, verifier = _build_tile_verifier(width, scheme, doc_ids, texts)
    return zip(
        *(
            (ids[left], ids[right], n_common, n_union)
            for left, right, n_common, n_union in verifier.links()
        )
    )
