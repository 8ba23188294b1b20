"""The `Site` class, which combines the source tables of one LMS instance with its policy."""

import os
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from course_audit.policy import Policy
from course_audit.sinks.folders import exists
from course_audit.sources.schemas import SCHEMAS, SourceError, conform_to_schema
from course_audit.sources.snapshot import Snapshot
from course_audit.sources.term_layout import TermLayout
from course_audit.workspace import materialize


class TableStore(Protocol):
    """Interface for reading tables by name, implemented by e.g. `Snapshot` and `Database`."""

    def read(self, spark: SparkSession, table: str) -> DataFrame: ...


@dataclass(frozen=True, eq=False)
class Site:
    """Lazily loads source tables and validates them against their declared schemas.

    `table` returns a table's declared columns. The properties return the same rows with the column
    names used by the plans, where each join key has the same name in every table.
    `index_folder` is where `index_content_tree` stores its indexes.
    """

    spark: SparkSession
    store: TableStore
    policy: Policy = Policy()
    shares_steps: bool = False
    index_folder: str | None = None
    _stored: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _replaced: frozenset[str] = frozenset()
    _tables: dict[str, DataFrame] = field(default_factory=dict, repr=False, init=False)
    _steps: dict[Callable, DataFrame] = field(
        default_factory=dict, repr=False, init=False
    )
    _terms: dict[str, Self] = field(default_factory=dict, repr=False, init=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = conform_to_schema(self._as_stored(name), name)
        return self._tables[name]

    def whole_rows(self, name: str) -> DataFrame:
        """Like `table`, plus a `row` struct of all source columns, declared or not. Used to copy tables."""
        return conform_to_schema(self._as_stored(name), name, "struct(*) AS row")

    def _as_stored(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise SourceError(f"unknown table {name!r}")
        if name not in self._stored:
            self._stored[name] = self.store.read(self.spark, name)
        return self._stored[name]

    def with_table(self, name: str, df: DataFrame) -> Self:
        """Return a copy with one table overridden, e.g. by a stream or micro-batch, and step caching disabled."""
        return replace(
            self,
            shares_steps=False,
            _stored=self._stored | {name: df},
            _replaced=self._replaced | {name},
        )

    def for_term(self, term: str | None) -> Self:
        """Return a site pruned to the term's partitions if possible, otherwise this site unchanged.

        The caller must still filter by term, and gets the same result either way.
        """
        can_prune = (
            isinstance(self.store, TermLayout)
            and self.store.follows(self.policy.courses)
            and not self._replaced
        )
        if term is None or not can_prune or self.has_one_term:
            return self
        self.policy.courses.term_prefix(term)
        return self._terms.setdefault(
            term, replace(self, store=replace(self.store, term=term), _stored={})
        )

    def around_term(self, term: str | None) -> Self:
        """Like `for_term`, plus every item that deploys one of the term's tests and the ancestors of all included items."""
        term_site = self.for_term(term)
        if (
            not term_site.has_one_term
            or self._replaced
            or not exists(self.spark, term_site.store.borrowed.version)
        ):
            return self
        return replace(
            term_site, store=replace(term_site.store, borrows=True), _stored={}
        )

    @property
    def has_one_term(self) -> bool:
        return isinstance(self.store, TermLayout) and self.store.term is not None

    def content_index_folder(self) -> str | None:
        """Return the ancestor index folder for this site's items, or None if changes to them could go undetected."""
        if "course_contents" in self._replaced:
            return None
        if isinstance(self.store, TermLayout):
            return self.store.index_folder
        if (
            isinstance(self.store, Snapshot)
            and self.index_folder
            and exists(self.spark, self.index_folder)
        ):
            return f"{self.index_folder}/content={self.store.fingerprint(self.spark, 'course_contents')}"
        return None

    def for_many_audits(self) -> Self:
        """Return a copy that caches the expensive steps shared between audits, chiefly HTML parsing."""
        return replace(self, shares_steps=True)

    def shared(self, step: Callable[[Self], DataFrame]) -> DataFrame:
        """Return the result of `step`, materialized on first use if `shares_steps` is set and lazy otherwise."""
        if not self.shares_steps:
            return step(self)
        if step not in self._steps:
            self._steps[step] = materialize(step(self))
        return self._steps[step]

    @property
    def courses(self) -> DataFrame:
        return self.table("course_main").toDF(
            "course_pk1", "course_id", "course_name", "date_created"
        )

    @property
    def users(self) -> DataFrame:
        return self.table("lms_users").toDF(
            "user_pk1", "user_id", "first_name", "last_name", "email"
        )

    @property
    def enrolments(self) -> DataFrame:
        return self.table("course_users").toDF(
            "course_pk1", "user_pk1", "role", "last_access"
        )

    @property
    def visits(self) -> DataFrame:
        return self.table("access_log").toDF("course_pk1", "user_pk1", "visited_at")

    @property
    def items(self) -> DataFrame:
        return self.table("course_contents").toDF(
            "item_pk1",
            "parent_pk1",
            "course_pk1",
            "title",
            "handler",
            "available",
            "body",
        )

    @property
    def tests(self) -> DataFrame:
        return self.table("course_assessment").toDF(
            "test_pk1", "course_pk1", "force_completion"
        )

    @property
    def item_targets(self) -> DataFrame:
        return self.table("content_link").toDF("item_pk1", "target_kind", "target_pk1")

    @property
    def attachments(self) -> DataFrame:
        return self.table("attached_files").toDF("file_pk1", "link_name")

    @property
    def item_attachments(self) -> DataFrame:
        return self.table("course_contents_files").toDF("item_pk1", "file_pk1")

    @property
    def paths(self) -> DataFrame:
        return self.table("xyf_urls").toDF(
            "file_id", "parent_id", "file_name", "full_path"
        )

    @property
    def files(self) -> DataFrame:
        return self.table("xyf_files").toDF("file_id", "file_size", "mime_type")

    @property
    def unit_courses(self) -> DataFrame:
        return self.table("domain_course_coll").toDF("domain_pk1", "course_pk1")

    @property
    def unit_roles(self) -> DataFrame:
        return self.table("domain_admin").toDF("domain_pk1", "system_role")


Source = str | os.PathLike | TableStore | Site


def open_site(
    spark: SparkSession,
    source: Source,
    policy: Policy | None = None,
    index_folder: str | None = None,
) -> Site:
    """Create a `Site` from a table store or a snapshot folder, either flat or partitioned by term.

    An existing `Site` is returned unchanged unless `policy` or `index_folder` overrides its settings.
    """
    if not source:
        raise SourceError("no source is given: name a snapshot folder or a database")
    if isinstance(source, Site):
        policy = policy or source.policy
        index_folder = index_folder or source.index_folder
        is_unchanged = (policy, index_folder) == (source.policy, source.index_folder)
        return (
            source
            if is_unchanged
            else replace(source, policy=policy, index_folder=index_folder)
        )
    if isinstance(source, str | os.PathLike):
        source = TermLayout.find(spark, os.fspath(source)) or Snapshot(
            os.fspath(source)
        )
    return Site(spark, source, policy or Policy(), index_folder=index_folder)


def read_source_table(
    spark: SparkSession, source: Source, name: str = "course_users"
) -> DataFrame:
    """Read a source table with its declared schema."""
    return open_site(spark, source).table(name)
