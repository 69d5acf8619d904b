"""The Parquet sample store: written by ingestion, rewritten by maintenance and read by reports.

It is a plain Parquet directory partitioned by ``day``, so any Spark reader sees the current rows
and gets partition pruning. New rows are appended as they arrive. Maintenance rewrites whole
partitions sorted by vehicle and trip, so that a report filtering on either skips most pages.

A Parquet directory written by an external program is also a valid store. Its rows are read in
place, and the first write migrates them into day partitions.
"""

import math
import uuid
from collections.abc import Callable, Collection, Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.functions.clock import day_no
from sensorlake.operators.cleaning import normalize_column_names
from sensorlake.operators.selection import filter_samples
from sensorlake.schema import (
    ARRIVAL_ORDER,
    DRIVE_KEY,
    LINE_SCHEMA,
    SAMPLE_COLUMNS,
    SAMPLE_KEY,
    SAMPLE_SCHEMA,
    UPLOAD_SCHEMA,
)
from sensorlake.sources.published import MicroBatch, PlainTable

# Row-level lineage; each column is null unless the job that wrote the row populates it.
LINEAGE_COLUMNS = (*ARRIVAL_ORDER, "run_no", "action")
STORE_SCHEMA = (
    StructType([*SAMPLE_SCHEMA, *(UPLOAD_SCHEMA[name] for name in ARRIVAL_ORDER)])
    .add("run_no", "integer")
    .add("action", "string")
    .add("day", "integer")
)

# Days further than this from the epoch go to the null partition along with undated rows, which
# bounds the partition count even if a faulty clock reports extreme values.
_MAX_DAY = 20_000
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# File name prefix of the sorted files written by maintenance.
_SORTED_FILE_PREFIX = "sorted"
# Two small metadata tables, committed with the data and ignored by its readers: an index of each
# drive's days in the sorted files, and a log of the CSV lines stored by strict loads.
_DRIVE_DAYS_DIR = "_records/drive_days"
_LOADED_LINES_DIR = "_records/loaded_lines"
_SINK_LOG_DIR = "_spark_metadata"

Day = int | None


def day_partition_value() -> Column:
    """Return the ``day`` partition value of a sample."""
    return F.when(day_no().between(-_MAX_DAY, _MAX_DAY), day_no().cast("int"))


def _partition_folder(day: Day) -> str:
    return f"day={_NULL_PARTITION if day is None else day}"


def _unsorted_files(files: Iterable[str]) -> list[str]:
    return [file for file in files if f"/{_SORTED_FILE_PREFIX}-" not in file]


def _has_rows(df: DataFrame) -> bool:
    """Check for rows with ``take``, which stops early, whereas ``isEmpty`` runs every task."""
    return bool(df.select().take(1))


class SampleStore(PlainTable):
    """The sample store at ``path``; nothing is created until the first write."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORE_SCHEMA)

    def read(self) -> DataFrame:
        df = self._scan(self._day_folders())
        external_entries = self._foreign_entries()
        return (
            df.unionByName(self._foreign_rows(external_entries))
            if external_entries
            else df
        )

    def samples(
        self, day_min: float | None = None, day_max: float | None = None
    ) -> DataFrame:
        """Return the sample columns, optionally filtered to a ``day_num`` range."""
        df = self.read()
        if (day_min, day_max) != (None, None):
            lower = -math.inf if day_min is None else day_min
            upper = math.inf if day_max is None else day_max
            day_filter = (F.col("day") > lower - 1) & (F.col("day") <= upper)
            df = df.where(
                F.coalesce(day_filter, F.lit(lower < -_MAX_DAY or upper > _MAX_DAY))
            )
        return filter_samples(
            df.select(*SAMPLE_COLUMNS), day_min=day_min, day_max=day_max
        )

    def is_empty(self) -> bool:
        """Return whether the store is empty, trying one partition first to avoid listing all."""
        return not (
            _has_rows(self._scan(self._day_folders()[:1])) or _has_rows(self.read())
        )

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> int:
        self._adopt_foreign_files()
        return super().append(df, batch)

    def append_each(self, df: DataFrame, split_col: str) -> None:
        """Append separate files for each value of ``split_col``, in a single pass."""
        self._adopt_foreign_files()
        staging_dir = self._new_draft()
        self._publish(
            staging_dir,
            self._write(df.hint("rebalance", split_col), staging_dir, split_col),
        )

    def append_lines(self, df: DataFrame) -> None:
        """Append rows and permanently log their ``file_name`` and ``line_no`` in one commit."""
        self._adopt_foreign_files()
        staging_dir = self._new_draft()
        added_files = self._write(df, staging_dir)
        lines = self._read_draft(staging_dir).select("file_name", "line_no")
        self._publish(
            staging_dir,
            added_files | self._record(staging_dir, _LOADED_LINES_DIR, lines),
        )

    def loaded_lines(self) -> DataFrame:
        """Return the lines logged by ``append_lines``, even if their rows were later removed."""
        return self._read_record(_LOADED_LINES_DIR, LINE_SCHEMA[:2])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire store with ``df``."""
        files = self._files_in(
            [*self._day_folders(), _DRIVE_DAYS_DIR, _LOADED_LINES_DIR]
        )
        self._write_sorted(df, files + self._foreign_entries(with_log=True))

    def unsorted_days(self) -> set[Day]:
        """Return the days that have been appended to since maintenance last rewrote them."""
        partition_values = {
            file.partition("/")[0].removeprefix("day=")
            for file in _unsorted_files(self._files_in(self._day_folders()))
        }
        return {
            None if value == _NULL_PARTITION else int(value)
            for value in partition_values
        }

    def read_around(self, drives: DataFrame) -> DataFrame:
        """Read the day partitions that may contain samples of the given drives."""
        self._adopt_foreign_files()
        schema = StructType([self.schema[name] for name in (*DRIVE_KEY, "day")])
        drive_days = self._read_record(_DRIVE_DAYS_DIR, schema)
        matches = (
            drive_days.join(drives, list(DRIVE_KEY), "left_semi")
            .select("day")
            .distinct()
            .collect()
        )
        partitions = set(
            map(_partition_folder, self.unsorted_days() | {day for (day,) in matches})
        )
        return self._scan(
            folder for folder in self._day_folders() if folder in partitions
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Collection[Day] | None = None,
        incoming: DataFrame | None = None,
    ) -> None:
        """Rewrite the given day partitions, by default the unsorted ones, using ``transform``.

        If ``transform`` only deletes and inserts rows, pass the inserted rows as ``incoming``. This
        avoids rereading the output to index its drives, since sorted files are already indexed.
        """
        self._adopt_foreign_files()
        if days := self.unsorted_days() if days is None else days:
            files = self._files_in(map(_partition_folder, days))
            try:
                self._write_sorted(transform(self._scan(files)), files, incoming)
            except Py4JJavaError:
                self._check_current(files)
                raise

    def _day_folders(self) -> list[str]:
        return [name for name in self._entries() if name.startswith("day=")]

    def _files_in(self, folders: Iterable[str]) -> list[str]:
        return [
            f"{f}/{name}" for f in folders for name in (self.root / f).visible_names()
        ]

    def _foreign_entries(self, with_log: bool = False) -> list[str]:
        """List externally written entries; a leftover file sink log would hide all later files."""
        names = [
            name for name in self.root.visible_names() if not name.startswith("day=")
        ]
        return [*names, _SINK_LOG_DIR] if with_log and self._has_sink_log() else names

    def _foreign_rows(self, entries: list[str]) -> DataFrame:
        """Read external files into the store's schema; non-integer IDs become null."""
        # Only a file sink's metadata log knows which of its files are committed.
        paths = (
            [self.root]
            if self._has_sink_log()
            else [self.root / entry for entry in entries]
        )
        reader = self.spark.read.option("basePath", self.root.path)
        df = normalize_column_names(reader.parquet(*(path.path for path in paths)))
        integer_ids = {
            name: F.when(F.col(name) % 1 == 0, F.col(name).try_cast("bigint"))
            for name, dtype in df.dtypes
            if name in DRIVE_KEY and dtype == "double"
        }
        return self._fitted(df.withColumns(integer_ids))

    def _has_sink_log(self) -> bool:
        return (self.root / _SINK_LOG_DIR).exists()

    def _adopt_foreign_files(self) -> None:
        self._finish_interrupted()
        if external_entries := self._foreign_entries():
            staging_dir = self._new_draft()
            added_files = self._write(
                self._foreign_rows(external_entries).hint("rebalance", "day"),
                staging_dir,
            )
            self._publish(
                staging_dir, added_files, self._foreign_entries(with_log=True)
            )

    def _fitted(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        schema = StructType(
            [*self.schema[:-1], *(df.schema[name] for name in extra_cols)]
        )
        return df.to(schema).withColumn("day", day_partition_value())

    def _write(
        self, df: DataFrame, staging_dir: str, *split_cols: str
    ) -> dict[str, str]:
        return self._write_days(
            self._fitted(df, *split_cols), staging_dir, "append", *split_cols
        )

    def _write_sorted(
        self,
        df: DataFrame,
        replaced_files: list[str],
        incoming: DataFrame | None = None,
    ) -> None:
        """Write sorted partitions, rebalanced so small days get one file and large days split."""
        staging_dir = self._new_draft()
        by_day = self._fitted(df).hint("rebalance", "day")
        added_files = self._write_days(
            by_day.sortWithinPartitions("day", *SAMPLE_KEY),
            staging_dir,
            _SORTED_FILE_PREFIX,
        )
        if incoming is None:
            unindexed_df = self._read_draft(staging_dir)
        else:
            unindexed_df = self._fitted(incoming)
            if appended_files := _unsorted_files(replaced_files):
                unindexed_df = unindexed_df.unionByName(self._scan(appended_files))
        drive_days = unindexed_df.select(*DRIVE_KEY, "day")
        self._publish(
            staging_dir,
            added_files | self._record(staging_dir, _DRIVE_DAYS_DIR, drive_days),
            replaced_files,
        )

    def _write_days(
        self, df: DataFrame, staging_dir: str, prefix: str, *split_cols: str
    ) -> dict[str, str]:
        files = [f"{staging_dir}/rows"]
        df.write.partitionBy(*split_cols, "day").parquet((self.root / files[0]).path)
        for _ in range(len(split_cols) + 2):
            files = self._files_in(files)
        return {
            file.removeprefix(
                f"{staging_dir}/"
            ): f"{file.split('/')[-2]}/{prefix}-{uuid.uuid4()}.parquet"
            for file in files
        }

    def _read_draft(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            (self.root / staging_dir / "rows").path
        )

    def _record(
        self, staging_dir: str, metadata_dir: str, df: DataFrame
    ) -> dict[str, str]:
        """Stage the distinct rows of ``df`` to be appended to a metadata table."""
        output_dir = self.root / staging_dir / "record"
        df.distinct().write.parquet(output_dir.path)
        return {
            f"{output_dir.name}/{name}": f"{metadata_dir}/{name}"
            for name in output_dir.visible_names()
        }

    def _read_record(self, metadata_dir: str, schema: StructType) -> DataFrame:
        self._finish_interrupted()
        folder = self.root / metadata_dir
        paths = [folder.path] if folder.exists() else []
        return self.spark.read.schema(schema).parquet(*paths)
