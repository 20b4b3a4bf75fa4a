"""Parquet tables with atomic append and overwrite on plain file storage.

Spark's own overwrite deletes the old rows before the new ones exist. Here every write goes to a new folder and
then becomes visible through one small commit file that records the active folders. A job that fails mid-write
therefore leaves the table unchanged, and no file is ever overwritten or deleted. A table must be written through one
`StoredTable` instance at a time, which threads may share.

A commit stores only the delta from its base version, which is its own version with the lowest set bit cleared. Reading
version n thus takes about log2(n) files, and a part appears in about as many, however long a stream keeps appending.
"""

from __future__ import annotations

import posixpath
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotlens.session import create_local_dataframe
from lotlens.sources import filesystem


class TableExistsError(Exception):
    """Raised when creating a table that already exists."""


@dataclass(frozen=True)
class StagedPart:
    """Data that is written and readable, but not visible in its table until it is committed."""

    table: StoredTable
    folder: str
    tags: dict[str, Any]
    schema: StructType

    @cached_property
    def rows(self) -> DataFrame:
        return self.table.spark.read.schema(self.schema).parquet(
            f"{self.table.path}/{self.folder}"
        )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


class StoredTable:
    """A table made of parts, each tagged with its origin, such as `task_id=7`.

    Tags make appends idempotent (a part replaces an earlier one with the same tags) and let a
    reader scan one task's parts without listing the others.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._lock = threading.RLock()
        self._last_seen: dict[str, Any] = {"version": 0, "parts": []}

    def exists(self) -> bool:
        return self._state()["version"] > 0

    def tags(self) -> list[dict[str, Any]]:
        """Return the tags of every part, oldest first."""
        return [part["tags"] for part in self._state()["parts"]]

    def has(self, **tags: Any) -> bool:
        return any(tags.items() <= part_tags.items() for part_tags in self.tags())

    def read(self, **tags: Any) -> DataFrame:
        """Read the parts matching `tags`, or all parts if no tags are given."""
        return self.read_parts(lambda part_tags: tags.items() <= part_tags.items())

    def read_parts(self, predicate: Callable[[dict[str, Any]], bool]) -> DataFrame:
        """Read the parts whose tags satisfy `predicate`. Other parts are pruned without listing their files."""
        state = self._state()
        if not state["version"]:
            raise FileNotFoundError(f"No table at {self.path}")
        schema = StructType.fromJson(state["schema"])
        folders = [
            f"{self.path}/{part['folder']}"
            for part in state["parts"]
            if predicate(part["tags"])
        ]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_local_dataframe(self.spark, [], schema)
        )

    def read_or_empty(self, schema: str, **tags: Any) -> DataFrame:
        return (
            self.read(**tags)
            if self.exists()
            else create_local_dataframe(self.spark, [], schema)
        )

    def create(self, df: DataFrame, **tags: Any) -> None:
        if self.exists():
            raise TableExistsError(self.path)
        self.replace(df, **tags)

    def append(self, df: DataFrame, **tags: Any) -> None:
        """Append `df`, creating the table if needed. Its columns must match the table schema, in any order."""
        self.commit(self.stage(df, **tags))

    def stage(self, df: DataFrame, **tags: Any) -> StagedPart:
        """Write `df` without committing it, for jobs that must finish other writes before it becomes visible."""
        folder = f"parts/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        return StagedPart(self, folder, tags, df.schema)

    def stage_split(
        self, df: DataFrame, partition_expr: str, tag_name: str, **tags: Any
    ) -> list[StagedPart]:
        """Stage one part per value of the integer SQL `partition_expr` in a single write, tagged as `tag_name`."""
        folder = f"parts/{uuid.uuid4().hex}"
        df.selectExpr("*", f"{partition_expr} AS _part").write.parquet(
            f"{self.path}/{folder}", partitionBy="_part"
        )
        fs, hadoop_path = filesystem.resolve_hadoop_path(
            self.spark, f"{self.path}/{folder}"
        )
        partition_dirs = sorted(
            status.getPath().getName()
            for status in fs.listStatus(hadoop_path)
            if status.isDirectory()
        )
        tags_by_dir = {
            name: {**tags, tag_name: int(name.removeprefix("_part="))}
            for name in partition_dirs
        }
        return [
            StagedPart(self, f"{folder}/{name}", part_tags, df.schema)
            for name, part_tags in tags_by_dir.items()
        ]

    def commit(
        self,
        *parts: StagedPart,
        replacing: Callable[[dict[str, Any]], bool] = lambda tags: False,
    ) -> None:
        """Commit staged parts atomically, also removing existing parts whose tags satisfy `replacing`."""
        if not parts:
            return
        with self._lock:
            state = self._state()
            schema = (
                StructType.fromJson(state["schema"])
                if state["version"]
                else parts[0].schema
            )
            if mismatched := next(
                (
                    part
                    for part in parts
                    if _get_column_types(part.schema) != _get_column_types(schema)
                ),
                None,
            ):
                raise ValueError(
                    f"Cannot append {mismatched.schema.simpleString()} to {schema.simpleString()}"
                )
            new_tags = [part.tags for part in parts if part.tags]
            retained = [
                entry
                for entry in state["parts"]
                if entry["tags"] not in new_tags and not replacing(entry["tags"])
            ]
            self._record(schema, [*retained, *map(self._entry, parts)])

    def replace(self, df: DataFrame, **tags: Any) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self.replace_with(self.stage(df, **tags))

    def replace_with(self, part: StagedPart) -> None:
        """Overwrite the table with `part`, which may have been staged by a sibling table."""
        self._record(part.schema, [self._entry(part)])

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        self._record(self.read().schema, [])

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced or uncommitted writes. Delete them only when no job is running."""
        referenced = {
            part["folder"].partition("/_part=")[0] for part in self._state()["parts"]
        }
        all_folders = (
            f"parts/{name}"
            for name in filesystem.list_child_names(self.spark, f"{self.path}/parts")
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _entry(self, part: StagedPart) -> dict[str, Any]:
        return {
            "folder": posixpath.relpath(f"{part.table.path}/{part.folder}", self.path),
            "tags": part.tags,
        }

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _state(self) -> dict[str, Any]:
        with self._lock:
            # Versions are contiguous, so exponential search finds the latest without a directory listing.
            version, step = self._last_seen["version"], 1
            while step:
                commit_exists = filesystem.exists(
                    self.spark, self._commit_path(version + step)
                )
                version, step = (
                    (version + step, step * 2)
                    if commit_exists
                    else (version, step // 2)
                )
            self._last_seen = self._state_at(version)
            return self._last_seen

    def _state_at(self, version: int) -> dict[str, Any]:
        if version == self._last_seen["version"]:
            return self._last_seen
        state = filesystem.read_json(self.spark, self._commit_path(version))
        if base_version := state.get("base"):
            removed_indices = set(state["removed"])
            state["parts"][:0] = [
                part
                for i, part in enumerate(self._state_at(base_version)["parts"])
                if i not in removed_indices
            ]
        return state

    def _record(self, schema: StructType, parts: list[dict[str, Any]]) -> None:
        with self._lock:
            version = self._state()["version"] + 1
            base_version, num_retained, removed_indices = version & (version - 1), 0, []
            for i, part in enumerate(
                self._state_at(base_version)["parts"] if base_version else ()
            ):
                if num_retained < len(parts) and parts[num_retained] == part:
                    num_retained += 1
                else:
                    removed_indices.append(i)
            state = {"version": version, "schema": schema.toNullable().jsonValue()}
            delta = {
                "base": base_version,
                "removed": removed_indices,
                "parts": parts[num_retained:],
            }
            filesystem.write_json(self.spark, self._commit_path(version), state | delta)
            self._last_seen = state | {"parts": parts}


class KeyedTable:
    """A merge-on-read table with one current row per key, for streams that keep updating their results.

    An upsert writes only the changed rows, partitioned by `bucket`, an integer SQL expression over the keys. Reads
    return the latest revision of each key and scan only the requested buckets. A bucket with more than `max_parts`
    parts is compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        bucket: str = "0",
        max_parts: int = 16,
    ):
        self.table = StoredTable(spark, path)
        self.keys = list(keys)
        self.schema = schema
        self.bucket = bucket
        self.max_parts = max_parts

    def exists(self) -> bool:
        return self.table.exists()

    def read(
        self, buckets: Collection[int] | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to `buckets` and semi-joined with `keys_df`."""

        def matches_buckets(tags: dict[str, Any]) -> bool:
            return buckets is None or tags["bucket"] in buckets

        if not self.exists():
            return create_local_dataframe(self.table.spark, [], self.schema)
        df = self.table.read_parts(matches_buckets)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        if (
            len(
                {
                    tags["revision"]
                    for tags in self.table.tags()
                    if matches_buckets(tags)
                }
            )
            > 1
        ):
            row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _revision DESC)"
            df = df.selectExpr("*", f"{row_number_sql} AS _age").where("_age = 1")
        return df.drop("_revision", "_age")

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching `keys_df`, whose columns are the keys that determine the bucket."""
        return self.read(
            {
                bucket
                for (bucket,) in keys_df.selectExpr(self.bucket).distinct().collect()
            },
            keys_df,
        )

    def upsert(self, df: DataFrame) -> set[int]:
        """Upsert `df`, which must have unique keys, and return the affected buckets."""
        revision = 1 + max((tags["revision"] for tags in self.table.tags()), default=0)

        def stage_revision(updates_df: DataFrame) -> list[StagedPart]:
            versioned_df = updates_df.selectExpr(
                "*", f"{revision}L AS _revision", f"{self.bucket} AS _bucket"
            )
            rebalanced_df = versioned_df.hint("rebalance", "_bucket").drop("_bucket")
            return self.table.stage_split(
                rebalanced_df, self.bucket, "bucket", revision=revision
            )

        self.table.commit(*(parts := stage_revision(df)))
        part_counts = Counter(tags["bucket"] for tags in self.table.tags())
        if to_compact := {
            bucket for bucket, count in part_counts.items() if count > self.max_parts
        }:
            self.table.commit(
                *stage_revision(self.read(to_compact)),
                replacing=lambda tags: tags["bucket"] in to_compact,
            )
        return {part.tags["bucket"] for part in parts}
