"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new one, so an interrupted job leaves
nothing to read. Here each write goes to a new directory and then adds a small commit file. Readers
follow the latest commit and never see uncommitted data. The commits in a multi-table transaction
reference a shared marker file (``seal``) and become visible once that file exists::

    <root>/<table>/v0000000002-<token>/part-*.parquet
    <root>/<table>/commits/0000000002.json
    <root>/_seals/<token>

Table files are never deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.session import scratch_folder
from holdfast.sources.buckets import BucketSpec
from holdfast.sources.files import SharedPath

# Number of append or upsert directories that are compacted into one.
FAN_IN = 8

_WRITTEN_IN = "_written_in"

# JSON-serialisable metadata that a writer stores with a commit.
Properties = Mapping[str, Any] | None
TableFilter = Callable[[DataFrame], DataFrame]


class MissingTableError(LookupError):
    """Raised when a required table is missing or was built from different inputs."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: its data directories, schema, provenance and layout."""

    version: int
    folders: list[str]
    schema: dict[str, Any]
    properties: dict[str, Any]
    patch_key: Sequence[str] = field(default_factory=list)
    partition_by: Sequence[str] = field(default_factory=list)
    buckets: BucketSpec | None = None
    seal: str | None = None

    @classmethod
    def parse(cls, text: str) -> Commit:
        commit = cls(**json.loads(text))
        return replace(commit, buckets=commit.buckets and BucketSpec(**commit.buckets))


class TableStore:
    """Manages the tables under a root directory, by default a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = SharedPath(
            spark, root or scratch_folder(spark, "tables")
        ).qualified()

    def current(self, name: str) -> Commit | None:
        """Return the table's latest visible commit, or None if there is none."""
        for version in range(self._last_version(name), 0, -1):
            commit = Commit.parse(self._record(name, version).read_text())
            if commit.seal is None or self._path("_seals", commit.seal).exists():
                return commit
        return None

    def holds(self, name: str, properties: Mapping[str, Any]) -> bool:
        """Return True if the table has a current commit with exactly these properties."""
        commit = self.current(name)
        return commit is not None and commit.properties == properties

    def location(self, name: str) -> str:
        """Return the single data directory of a table written by :meth:`replace`."""
        (folder,) = self.required(name).folders
        return f"{self.root}/{name}/{folder}"

    def required(self, name: str) -> Commit:
        """Return the current commit, raising :class:`MissingTableError` if there is none."""
        commit = self.current(name)
        if commit is None:
            raise MissingTableError(f"{self.root} holds no complete table named {name}")
        return commit

    def read(
        self,
        name: str,
        commit: Commit | None = None,
        keep: TableFilter = lambda rows: rows,
    ) -> DataFrame:
        """Read the current snapshot, or that of a staged ``commit``, isolated from later writes.

        ``keep`` filters the table by key before upserts are merged on read.
        """
        commit = commit or self.required(name)
        rows = keep(self._scan(name, commit, commit.folders))
        if commit.patch_key and len(commit.folders) > 1:
            upserts_df = keep(self._scan(name, commit, commit.folders[1:]))
            latest_df = upserts_df.groupBy(*commit.patch_key).agg(
                F.max(_WRITTEN_IN).alias("_latest")
            )
            rows = rows.join(latest_df, list(commit.patch_key), "left").filter(
                F.col(_WRITTEN_IN) == F.coalesce("_latest", _WRITTEN_IN)
            )
        return rows.drop(_WRITTEN_IN, "_latest")

    def replace(
        self, name: str, rows: DataFrame, properties: Properties = None, **layout: Any
    ) -> None:
        """Atomically overwrite the table with ``rows``, which may be derived from that table."""
        self.commit({name: self.stage(name, rows, properties, **layout)})

    def append(self, name: str, rows: DataFrame, properties: Properties = None) -> None:
        """Append ``rows``. They are compacted at most once, together with adjacent appends."""
        kept, compaction_df = self._due_for_combining(name, levels=1)
        rows = rows if compaction_df is None else compaction_df.unionByName(rows)
        self.replace(name, rows, properties, kept=kept)

    def patch(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        properties: Properties = None,
    ) -> None:
        """Upsert ``rows`` incrementally, replacing all stored rows with a matching key.

        Compaction is tiered, so after n upserts there are O(log n) directories and each row has
        been rewritten O(log n) times.
        """
        kept, compaction_df = self._due_for_combining(name)
        if compaction_df is not None:
            rows = compaction_df.join(rows, list(key), "left_anti").unionByName(rows)
        versioned_df = rows.withColumn(_WRITTEN_IN, F.lit(self._last_version(name) + 1))
        self.replace(name, versioned_df, properties, kept=kept, patch_key=key)

    def stage(
        self,
        name: str,
        rows: DataFrame,
        properties: Properties = None,
        kept: Sequence[str] = (),
        **layout: Any,
    ) -> Commit:
        """Write a table's next version, which is not visible to readers until it is committed.

        ``layout`` accepts the commit fields ``patch_key``, ``partition_by`` and ``buckets``.
        """
        version = self._last_version(name) + 1
        folder = f"v{version:010d}-{uuid.uuid4().hex[:12]}"
        schema = rows.schema.jsonValue()
        location = f"{self.root}/{name}/{folder}"
        commit = Commit(
            version, [*kept, folder], schema, dict(properties or {}), **layout
        )
        if commit.buckets:
            commit.buckets.write(rows, location)
        else:
            rows.write.partitionBy(*commit.partition_by).parquet(location)
        return commit

    def commit(self, staged: Mapping[str, Commit]) -> None:
        """Atomically commit the staged versions of one or more tables."""
        transaction_id = uuid.uuid4().hex if len(staged) > 1 else None
        for name, commit in staged.items():
            commit_json = json.dumps(
                asdict(replace(commit, seal=transaction_id)), indent=1
            )
            self._record(name, commit.version).create_text(commit_json)
        if transaction_id:
            self._path("_seals", transaction_id).create_text(" ".join(staged))

    def superseded_folders(self) -> list[str]:
        """Return the data directories superseded by later commits, for external cleanup."""
        return [
            f"{self.root}/{name}/{folder}"
            for name in self._path().names("[a-z]*")
            if (commit := self.current(name))
            for folder in self._path(name).names("v[0-9]*")
            if folder < commit.folders[-1] and folder not in commit.folders
        ]

    def _due_for_combining(
        self, name: str, levels: float = float("inf")
    ) -> tuple[list[str], DataFrame | None]:
        """Return the directories the next write retains and the rows it must compact, if any.

        One tier is compacted for each carry when the version is incremented in base ``FAN_IN``.
        """
        commit, num_tiers = self.current(name), 0
        if commit is None:
            return [], None
        while (
            num_tiers < levels and (commit.version + 1) % FAN_IN ** (num_tiers + 1) == 0
        ):
            num_tiers += 1
        split_idx = max(len(commit.folders) - num_tiers * (FAN_IN - 1), 0)
        to_compact = replace(commit, folders=commit.folders[split_idx:])
        return commit.folders[:split_idx], (
            self.read(name, to_compact) if to_compact.folders else None
        )

    def _scan(self, name: str, commit: Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        locations = [f"{self.root}/{name}/{folder}" for folder in folders]
        if commit.buckets:
            return commit.buckets.read(self.spark, schema, *locations)
        return self.spark.read.schema(schema).parquet(*locations)

    def _last_version(self, name: str) -> int:
        latest_file = self._path(name, "commits").last_name("*.json")
        return int(latest_file.removesuffix(".json")) if latest_file else 0

    def _record(self, name: str, version: int) -> SharedPath:
        return self._path(name, "commits", f"{version:010d}.json")

    def _path(self, *parts: str) -> SharedPath:
        return SharedPath(self.spark, "/".join([self.root, *parts]))
