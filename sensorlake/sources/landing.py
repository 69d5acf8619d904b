"""Writing CSV uploads to the landing directory and identifying the upload a row came from.

An upload is either a CSV file under its own name, or a directory ``upload=<encoded name>`` with one
CSV file per ``piece=<number>`` partition, each starting with the header. The partitioned layout
lets many tasks write one large upload in parallel; a typical upload is a single chunk.
"""

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.csv_text import is_blank
from sensorlake.skew.joins import lookup_join
from sensorlake.sources.folders import HadoopPath

LINES_PER_FILE = 500_000

# Options for streaming file sources. By default, Spark silently skips a file that is moved in with
# a modification time more than a week older than the newest file's.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def upload_name(file_uri: Column) -> Column:
    """Extract the upload name from a file's ``_metadata.file_path``."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    upload_dir = F.substring_index(F.substring_index(file_uri, "/", -3), "/", 1)
    # Decode three layers: URI escaping, Spark's partition path escaping, and our own URL encoding.
    name_from_dir = F.url_decode(
        percent_decode(percent_decode(F.substring_index(upload_dir, "=", -1)))
    )
    name_from_file = percent_decode(F.substring_index(file_uri, "/", -1))
    return F.when(upload_dir.startswith("upload="), name_from_dir).otherwise(
        name_from_file
    )


def land_file(spark: SparkSession, local_csv: str, landing_dir: str) -> str:
    """Upload a local CSV file under a timestamped name and return its new path."""
    source = Path(local_csv)
    if not source.is_file():
        raise FileNotFoundError(local_csv)
    target = (
        HadoopPath(spark, landing_dir)
        / f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{source.name}"
    )
    target.copy_from_local(str(source.resolve()))
    return target.path


def _exclude_landed_files(lines_df: DataFrame, landing_dir: str) -> DataFrame:
    spark = lines_df.sparkSession
    if not HadoopPath(spark, landing_dir).child_names():
        return lines_df
    files_df = spark.read.load(
        landing_dir, format="binaryFile", recursiveFileLookup=True
    )
    landed_df = files_df.select(
        upload_name(F.col("_metadata.file_path")).alias("file_name")
    )
    return lookup_join(lines_df, landed_df.distinct(), ["file_name"], "left_anti")


def _split_into_chunks(lines_df: DataFrame, lines_per_file: int) -> DataFrame:
    """Assign non-blank lines to chunks (``piece``), repeating the header in each later chunk."""
    non_blank_df = lines_df.where(~is_blank(F.col("line_text")))
    non_blank_df = non_blank_df.withColumn(
        "piece", F.floor(F.col("line_no") / lines_per_file)
    )
    repeated_headers_df = (
        non_blank_df.groupBy("file_name", "piece")
        .agg(F.min(F.struct("line_no", "line_text")).alias("first"))
        .withColumn("header", F.min("first").over(Window.partitionBy("file_name")))
        .where(F.col("first") != F.col("header"))
        .select("file_name", "piece", "header.*")
    )
    return non_blank_df.unionByName(repeated_headers_df)


def land_lines(
    lines_df: DataFrame, landing_dir: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Restore archived uploads, given as one row per line, to the landing directory.

    Uploads that already exist there are skipped and left unchanged.
    """
    (
        _split_into_chunks(_exclude_landed_files(lines_df, landing_dir), lines_per_file)
        .withColumn("upload", F.url_encode("file_name"))
        .repartition("upload", "piece")
        .sortWithinPartitions("upload", "piece", "line_no")
        .select("upload", "piece", "line_text")
        .write.partitionBy("upload", "piece")
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(landing_dir)
    )
