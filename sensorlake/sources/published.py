"""Plain Parquet tables with crash-safe commits.

Spark's overwrite mode deletes before it writes, and its append mode duplicates rows when a batch is
replayed. Here a job writes to a staging directory that readers ignore, records the required renames
in a manifest, and then applies them. If it fails before writing the manifest, the table is
unchanged; if it fails afterwards, the next job to open the table completes the renames. Replaced
files are retained under ``_retired``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.session import checkpoint_and_aggregate
from sensorlake.sources.folders import HadoopPath

_DRAFTS_DIR = "_drafts"
_RETIRED_DIR = "_retired"
_BATCHES_DIR = "_batches"
_RENAMES_FILE = "_renames.json"
_BUCKET_COLUMN = "bucket"
_DELETED_COLUMN = "_deleted"


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by its stream id and its batch number in that stream."""

    stream: str
    number: int


class PublishedTable:
    """A directory of Parquet files that uses the commit protocol described above.

    Rows are conformed to the schema by name: missing columns become null, extra ones are dropped.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.root = HadoopPath(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._scan(self._entries())

    def includes(self, batch: MicroBatch | None) -> bool:
        """Return whether this batch has already been committed."""
        self._finish_interrupted()
        return batch is not None and any(
            n >= batch.number for n in self._last_batches(batch)
        )

    def retired_folders(self) -> list[str]:
        """List the directories that hold replaced files or uncommitted staged data.

        Call only while no job is writing to the table, since in-progress writes are listed too.
        """
        self._finish_interrupted()
        parents = self.root / _DRAFTS_DIR, self.root / _RETIRED_DIR
        return sorted(
            (parent / name).path for parent in parents for name in parent.child_names()
        )

    def _entries(self) -> list[str]:
        self._finish_interrupted()
        return self.root.visible_names()

    def _scan(
        self, entries: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema or self.schema)
        paths = [(self.root / entry).path for entry in entries]
        return (reader.option("basePath", self.root.path) if paths else reader).parquet(
            *paths
        )

    def _last_batches(self, batch: MicroBatch) -> list[int]:
        return [
            int(name)
            for name in (self.root / _BATCHES_DIR / batch.stream).visible_names()
        ]

    def _new_draft(self) -> str:
        return f"{_DRAFTS_DIR}/{uuid.uuid4().hex}"

    def _publish(
        self,
        staging_dir: str,
        added: Mapping[str, str],
        replaced: Sequence[str] = (),
        batch: MicroBatch | None = None,
    ) -> None:
        """Commit the staged ``added`` entries to the table and retire the ``replaced`` ones."""
        self._finish_interrupted()
        self._check_current(replaced)
        retired_dir = staging_dir.replace(_DRAFTS_DIR, _RETIRED_DIR)
        renames = {f"{staging_dir}/{entry}": target for entry, target in added.items()}
        renames |= {
            entry: f"{retired_dir}/{entry.replace('/', '-')}" for entry in replaced
        }
        if batch is not None:
            # Each stream has one empty marker file, named after its last committed batch.
            marker_dir = f"{_BATCHES_DIR}/{batch.stream}"
            initial_marker = f"{staging_dir}/{_BATCHES_DIR}"
            marker = next(
                (f"{marker_dir}/{number}" for number in self._last_batches(batch)),
                initial_marker,
            )
            if marker == initial_marker:
                (self.root / marker).create("")
            renames[marker] = f"{marker_dir}/{batch.number}"
        (self.root / staging_dir / _RENAMES_FILE).create(json.dumps(renames))
        self._rename(renames)
        (self.root / staging_dir).remove()

    def _check_current(self, entries: Iterable[str]) -> None:
        if not all((self.root / entry).exists() for entry in entries):
            raise RuntimeError(
                f"another job has rewritten the same part of {self.root.path}"
            )

    def _rename(self, renames: Mapping[str, str]) -> None:
        """Apply renames idempotently, since another job or an earlier run may have applied some."""
        for parent_dir in {target.rpartition("/")[0] for target in renames.values()}:
            (self.root / parent_dir).make_folder()
        for source, target in renames.items():
            try:
                (self.root / source).move_to(self.root / target)
            except OSError:
                if (self.root / source).exists():
                    raise

    def _finish_interrupted(self) -> None:
        for name in (self.root / _DRAFTS_DIR).child_names():
            manifest_path = f"{_DRAFTS_DIR}/{name}/{_RENAMES_FILE}"
            if renames_json := (self.root / manifest_path).read_text_if_present():
                self._rename(
                    json.loads(renames_json)
                    | {manifest_path: f"{_RETIRED_DIR}/{name}/{_RENAMES_FILE}"}
                )


class PlainTable(PublishedTable):
    """A table that supports appends and full overwrites, readable by any Parquet reader."""

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> int:
        """Append rows and return the number written. A replayed or empty batch is a no-op."""
        if self.includes(batch):
            return 0
        staging_dir = self._new_draft()
        observation = Observation()
        added = self._write(
            df.observe(observation, F.count("*").alias("rows")), staging_dir
        )
        if added and observation.get["rows"]:
            self._publish(staging_dir, added, batch=batch)
            return observation.get["rows"]
        (self.root / staging_dir).remove()
        return 0

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        existing_entries = self._entries()
        staging_dir = self._new_draft()
        self._publish(staging_dir, self._write(df, staging_dir), existing_entries)

    def _write(self, df: DataFrame, staging_dir: str) -> dict[str, str]:
        """Write ``df`` to the staging directory and map each entry to its path in the table."""
        df.to(self.schema).write.parquet((self.root / staging_dir).path)
        return {name: name for name in (self.root / staging_dir).visible_names()}


class MultipartTable(PublishedTable):
    """A table written in numbered partitions that can be read selectively."""

    def add_part(self, df: DataFrame, part_number: int) -> None:
        """Commit ``df`` as the given partition, unless it already exists."""
        part_dir = f"part={part_number}"
        staging_dir = self._new_draft()
        self._finish_interrupted()
        if not (self.root / part_dir).exists():
            df.to(self.schema).write.parquet((self.root / staging_dir / part_dir).path)
            self._publish(staging_dir, {part_dir: part_dir})

    def read_parts(self, part_numbers: Iterable[int]) -> DataFrame:
        """Read the given partitions, including the ``part`` column, without listing any others."""
        schema = StructType(list(self.schema)).add("part", "long")
        return self._scan([f"part={number}" for number in part_numbers], schema)


class KeyedTable(PublishedTable):
    """A single-writer table with one row per key, readable by any Parquet reader.

    Rows are partitioned by ``bucket``, a hash of their key, and an upsert rewrites only the affected
    buckets. Bucket names include the number of ``buckets``, which only ``replace`` can change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        buckets: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.buckets = buckets

    def read(self) -> DataFrame:
        return self._scan(self._stored_buckets())

    def upsert(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        deleted: Column | None = None,
    ) -> None:
        """Insert or update rows by key, unless the batch has already been committed.

        Rows matching the ``deleted`` predicate delete their key from the table instead.
        """
        if self.includes(batch):
            return
        stored_buckets = self._stored_buckets()
        changes_df, affected_buckets = checkpoint_and_aggregate(
            df.withColumn(
                _DELETED_COLUMN,
                F.lit(False) if deleted is None else deleted.eqNullSafe(True),
            )
            .to(StructType(list(self.schema)).add(_DELETED_COLUMN, "boolean"))
            .dropDuplicates(self.keys),
            F.collect_set(self._bucket()),
        )
        bucket_dirs = {
            f"{_BUCKET_COLUMN}={bucket}" for bucket in affected_buckets
        }.intersection(stored_buckets)
        replaced = self._files(bucket_dirs)
        existing_df = self._scan(bucket_dirs)
        changed_keys_df = changes_df.select(*self.keys)
        join_condition = [
            existing_df[key].eqNullSafe(changed_keys_df[key]) for key in self.keys
        ]
        unchanged_df = existing_df.join(changed_keys_df, join_condition, "left_anti")
        self._rewrite(
            unchanged_df.union(
                changes_df.where(~F.col(_DELETED_COLUMN)).drop(_DELETED_COLUMN)
            ),
            replaced,
            batch,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        entries = self._entries()
        non_bucket_entries = [entry for entry in entries if not self._is_bucket(entry)]
        self._rewrite(
            df.to(self.schema),
            self._files(filter(self._is_bucket, entries)) + non_bucket_entries,
        )

    def _rewrite(
        self, df: DataFrame, replaced: Sequence[str], batch: MicroBatch | None = None
    ) -> None:
        staging_dir = self._new_draft()
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket()).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(
            (self.root / staging_dir).path
        )
        staged_files = self._files(
            f"{staging_dir}/{name}"
            for name in (self.root / staging_dir).visible_names()
        )
        added = [file.removeprefix(f"{staging_dir}/") for file in staged_files]
        self._publish(staging_dir, {file: file for file in added}, replaced, batch)

    def _scan(
        self, entries: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        return super()._scan(entries, schema).drop(_BUCKET_COLUMN)

    def _bucket(self) -> Column:
        bucket_id = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))
        return F.concat(bucket_id.cast("string"), F.lit(f"-of-{self.buckets}"))

    def _is_bucket(self, entry: str) -> bool:
        return entry.startswith(f"{_BUCKET_COLUMN}=") and entry.endswith(
            f"-of-{self.buckets}"
        )

    def _stored_buckets(self) -> list[str]:
        entries = self._entries()
        if not all(map(self._is_bucket, entries)):
            raise ValueError(
                f"{self.root.path} is not a keyed table of {self.buckets} buckets"
            )
        return entries

    def _files(self, directories: Iterable[str]) -> list[str]:
        return [
            f"{path}/{name}"
            for path in directories
            for name in (self.root / path).visible_names()
        ]
