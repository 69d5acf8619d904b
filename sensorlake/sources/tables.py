"""Readers for the four Parquet tables in a fleet's data directory, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schema import LINE_SCHEMA, REQUEST_SCHEMA, SAMPLE_SCHEMA, UPLOAD_SCHEMA


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw historical samples, one row per reading."""
    return spark.read.schema(SAMPLE_SCHEMA).parquet(
        f"{data_dir}/sensor_samples.parquet"
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incremental uploads: raw samples with source file, line number and ingestion time."""
    return spark.read.schema(UPLOAD_SCHEMA).parquet(
        f"{data_dir}/upload_samples.parquet"
    )


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived CSV uploads, one row per line of each file."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/landing_lines.parquet")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read report requests and their parameters."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(
        f"{data_dir}/report_requests.parquet"
    )
