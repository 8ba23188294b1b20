"""Filter URLs against allowlists and blocklists stored as memory-mapped arrays of sorted hashes."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from course_audit.llm.tasks import Columns, map_to_struct, map_groups, iter_rows
from course_audit.llm.texts import null_to_empty, to_utf8
from course_audit.workspace import materialize, new_temp_path

ALLOW, BLOCK = "allow", "block"
# Must match the seed of Spark's `xxhash64`, so that tasks compute the same digests Spark used to shard the rules.
_SEED = 42
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class SortedDigests:
    """Index entries sorted by 64-bit `digest`, each storing its full `key` to resolve hash collisions."""

    def __init__(self, entries: pa.RecordBatch):
        self.entries = entries

    @classmethod
    def mapped(cls, file_path: str) -> Self:
        """Memory-map a shard file. Workers on the same machine share its pages and load only those they access."""
        return cls(pa.ipc.open_stream(pa.memory_map(file_path)).read_next_batch())

    def find(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """Return the row index of each key, or -1 if absent. Rows with the same digest are scanned for a key match."""
        sorted_digests = self.entries["digest"].to_numpy()
        rows = sorted_digests.searchsorted(digests)
        ends = sorted_digests.searchsorted(digests, side="right")
        found = np.full(len(digests), -1)
        while len(pending := np.flatnonzero((rows < ends) & (found < 0))):
            is_match = pc.equal(
                self.entries["key"].take(rows[pending]), keys.take(pending)
            ).to_numpy(zero_copy_only=False)
            found[pending[is_match]] = rows[pending[is_match]]
            rows += 1
        return found


@dataclass(frozen=True)
class RuleIndex:
    """A hash-sharded rule index replicated to every executor, with one file per non-empty shard.

    The index has one entry per rule, keyed by host and path, and one per host listing the path lengths
    of its rules. Matching a URL therefore takes one lookup per host label, plus a few for the path.
    """

    files: tuple[str, ...]
    shards: int
    longest_key: int

    def match(self, hosts: pa.Array, paths: pa.Array) -> Columns:
        """Return the longest matching rule and its verdict for each URL."""
        urls = list(iter_rows(hosts, paths))
        domains = [
            (i, domain)
            for i, (host, _) in enumerate(urls)
            for domain in self._domains(host)
        ]
        path_lengths = self._get([domain for _, domain in domains], "path_lengths")
        candidates = [
            (i, domain + urls[i][1][:length])
            for (i, domain), lengths in zip(domains, path_lengths, strict=True)
            for length in lengths or ()
            if length <= len(urls[i][1])
        ]
        rules = [None] * len(urls)
        verdicts = [None] * len(urls)
        for (i, rule), verdict in zip(
            candidates,
            self._get([rule for _, rule in candidates], "verdict"),
            strict=True,
        ):
            if verdict and len(rule.decode(errors="replace")) > len(rules[i] or ""):
                rules[i], verdicts[i] = rule.decode(errors="replace"), verdict
        return rules, verdicts

    def _domains(self, host: bytes) -> list[bytes]:
        """Return the host and its parent domains, longest first. Hosts too long to match any key are left-truncated."""
        labels = host[-self.longest_key - 1 :].split(b".")
        return [b".".join(labels[start:]) for start in range(len(labels))]

    def _get(self, keys: Sequence[bytes], field: str) -> list:
        digests = np.fromiter(
            (xxh64_intdigest(key, _SEED) for key in keys), np.uint64
        ).view(np.int64)
        key_array = pa.array(keys, pa.binary())
        shard_ids = digests % self.shards
        values = [None] * len(keys)
        for file in self.files:
            shard = SortedDigests.mapped(SparkFiles.get(file))
            key_indices = np.flatnonzero(
                shard_ids == shard.entries["digest"][0].as_py() % self.shards
            )
            rows = shard.find(digests[key_indices], key_array.take(key_indices))
            for i, value in zip(
                key_indices[rows >= 0],
                shard.entries[field].take(rows[rows >= 0]).to_pylist(),
                strict=True,
            ):
                values[i] = value
        return values


def build_rule_index(
    rules: DataFrame, shard_bytes: int = 2**25, max_bytes: int = 2**35
) -> RuleIndex:
    """Build a sorted index from `host`, `path` and `verdict` rows and distribute it to the executors.

    Tasks build the shards and write them to shared storage. Each executor stores every shard on local
    disk, so rules exceeding `max_bytes` raise a ValueError. A missing leading `/` is added to each path,
    except that a null or empty path matches every URL of the host. Rules without a host, or with a
    verdict other than `allow` or `block`, are ignored. When rules conflict, `block` takes precedence.
    """
    host = to_utf8(_ascii_lower(F.col("host")))
    path = to_utf8(F.regexp_replace("path", "^(?=[^/])", "/"))
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    entries = materialize(
        valid_rules.select(F.concat(host, path).alias("key"), "verdict")
        .unionByName(
            valid_rules.select(host.alias("key"), F.length(path).alias("path_length")),
            allowMissingColumns=True,
        )
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            F.collect_set("path_length").alias("path_lengths"),
        )
        .select(F.xxhash64("key").alias("digest"), "*")
    )
    total_bytes, longest_key = entries.selectExpr(
        "nvl(sum(length(key) + 32), 0)", "nvl(max(length(key)), 0)"
    ).first()
    if total_bytes > max_bytes:
        raise ValueError(
            f"the rules take {total_bytes} bytes, but an executor may keep only {max_bytes}"
        )
    num_shards = total_bytes // shard_bytes + 1
    sharded = entries.withColumn("shard", F.pmod("digest", F.lit(num_shards)))
    files = _distribute_shards(
        map_groups(sharded, ["shard"], _serialize_shard, "content binary")
    )
    return RuleIndex(files, num_shards, longest_key)


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the matching `rule` and its `verdict`, without a shuffle.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased. The path runs from there
    to `?` or `#`. Both are empty if the URL is null or has no `://`. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule wins, with ties broken by
    the longer host. If no rule matches, `rule` is null and the verdict is `default`. Other columns pass
    through unless an output column overwrites them. Empty input produces empty output.
    """
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    match = map_to_struct(
        pages.sparkSession,
        index.match,
        "rule string, verdict string",
        to_utf8("host"),
        to_utf8("path"),
    )
    return (
        pages.withColumns({"host": _ascii_lower(host), "path": path})
        .withColumn("rule", match)
        .withColumns(
            {
                "rule": F.col("rule.rule"),
                "verdict": F.coalesce("rule.verdict", F.lit(default)),
            }
        )
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _serialize_shard(*columns: pa.Array) -> Columns:
    entries = pa.record_batch(
        list(columns), names=["digest", "key", "verdict", "path_lengths"]
    ).sort_by("digest")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, entries.schema) as writer:
        writer.write_batch(entries)
    return [[sink.getvalue().to_pybytes()]]


def _distribute_shards(shards: DataFrame) -> tuple[str, ...]:
    """Write each row's `content` to its own file, distribute the files to all executors and return their names."""
    spark = shards.sparkSession
    folder = new_temp_path(spark, "url-rules")
    # The text writer preserves the raw bytes. The newline it appends falls after the end of the Arrow stream.
    shards.select(F.col("content").cast("string")).write.options(
        maxRecordsPerFile=1, compression="none"
    ).text(folder)
    shard_files = spark.read.format("binaryFile").load(folder).filter("length > 0")
    file_names = tuple(
        name for (name,) in shard_files.select("_metadata.file_name").collect()
    )
    for file_name in file_names:
        spark.sparkContext.addFile(f"{folder}/{file_name}")
    return file_names
