"""Readers and a writer for the loggers' CSV format: a header line, then one sample per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.csv_text import (
    is_blank,
    split_fields,
    with_fields,
    cast_sample_columns,
    strip_byte_order_mark,
)
from sensorlake.operators.cleaning import normalize_column_names
from sensorlake.schema import (
    RAW_HEADERS,
    RAW_SCHEMA,
    SAMPLE_COLUMNS,
    STANDARD_HEADER,
    TEXT_COLUMNS,
)
from sensorlake.skew.joins import lookup_join
from sensorlake.sources.landing import FILE_STREAM_OPTIONS, upload_name

# With Spark's default maxColumns of 20,480, one long malformed line would block ingestion forever.
_CSV_OPTIONS = {"header": True, "escape": '"', "maxColumns": 1_000_000}


def stream_raw(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Stream samples from the landing directory, with ``file_name``. Fields map by position."""
    reader = spark.readStream.schema(RAW_SCHEMA).options(
        **_CSV_OPTIONS, **FILE_STREAM_OPTIONS
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_name = upload_name(F.col("_metadata.file_path")).alias("file_name")
    return cast_sample_columns(
        normalize_column_names(reader.csv(landing_dir).select(file_name, "*"))
    )


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return each partition's first row by keeping only the LocalLimit of a ``limit(1)`` plan."""
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.queryExecution().analyzed().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)


def _leading_lines(lines_df: DataFrame) -> DataFrame:
    """Return one or more lines from the start of every file, in file order.

    A filter on file size prunes files from the scan, but a filter on block offset still reads them
    in full. The first block of a large file gets its own task, which can stop after one line.
    """
    spark = lines_df.sparkSession
    # If the partition count is capped, even full-size blocks have to share a task.
    if spark.conf.get("spark.sql.files.maxPartitionNum", None) is None:
        is_large_file = F.col("file_size") >= spark._jconf.filesMaxPartitionBytes()
        lines_df = lines_df.where(~is_large_file).union(
            _first_row_per_partition(lines_df.where(is_large_file))
        )
    return lines_df.where(F.col("file_block_start") == 0)


def _with_header_mapping(lines_df: DataFrame) -> DataFrame:
    """Add the file's ``header`` line and each sample column's index (``places``), -1 if absent.

    Only files with a non-standard header are looked up, so the join stays small with many files.
    """
    column_indexes = F.transform(
        F.lit(list(RAW_HEADERS)),
        lambda raw_name: F.array_position("names", raw_name) - 1,
    )
    nonstandard_headers_df = (
        _leading_lines(lines_df)
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy("file_path")
        .agg(F.min_by("line", "position").alias("header"))
        .where(F.col("header") != STANDARD_HEADER)
        .withColumn("names", split_fields(F.col("header")))
        .select(
            "file_path", "header", column_indexes.cast("array<int>").alias("places")
        )
    )
    standard_indexes = F.sequence(F.lit(0), F.lit(len(RAW_HEADERS) - 1))
    return (
        lookup_join(lines_df, nonstandard_headers_df, ["file_path"], "left")
        .fillna({"header": STANDARD_HEADER})
        .withColumn("places", F.coalesce("places", standard_indexes))
    )


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read uncleaned samples from a CSV file or directory, with ``file_name``.

    Fields map by name using each file's own header, so files may reorder, omit or add columns.
    Spark's CSV reader would apply one header to all files, so each file's header is instead read
    separately and joined to its lines.
    """
    lines_df = (
        spark.read.text(path, recursiveFileLookup=True)
        .where(~is_blank(F.col("value")))
        .select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_block_start",
            strip_byte_order_mark(F.col("value")).alias("line"),
        )
    )
    data_lines_df = _with_header_mapping(lines_df).where(
        F.col("line") != F.col("header")
    )
    with_file_name_df = data_lines_df.withColumn(
        "file_name", upload_name(F.col("file_path"))
    )
    column_exprs = [
        f"get(fields, places[{i}]) AS {name}" for i, name in enumerate(SAMPLE_COLUMNS)
    ]
    return cast_sample_columns(
        with_fields(with_file_name_df, "line").selectExpr("file_name", *column_exprs)
    )


def write_raw(samples_df: DataFrame, path: str) -> None:
    """Export samples as CSV with raw headers to a new directory; line breaks become spaces."""
    single_line_columns = {
        name: F.translate(name, "\r\n", "  ") for name in TEXT_COLUMNS
    }
    raw_df = (
        samples_df.select(*SAMPLE_COLUMNS)
        .withColumns(single_line_columns)
        .toDF(*RAW_HEADERS)
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    raw_df.write.options(**_CSV_OPTIONS, **whitespace_options).csv(path)
