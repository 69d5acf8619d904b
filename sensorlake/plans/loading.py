"""Plans for ingestion and store maintenance. Each plan that writes uses a new work folder."""

from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import maintenance
from sensorlake.app import SensorLake
from sensorlake.functions.clock import day_no, ingestion_date
from sensorlake.functions.numeric import round_half_up
from sensorlake.functions.readings import nullify_non_finite_readings
from sensorlake.operators.cleaning import clean
from sensorlake.operators.vehicles import vehicle_summary
from sensorlake.schema import SAMPLE_COLUMNS
from sensorlake.session import checkpoint, unique_work_folder
from sensorlake.skew.ordering import with_row_index
from sensorlake.sources.fallback import NoDataAvailable, choose_source, read_samples
from sensorlake.sources.folders import HadoopPath
from sensorlake.sources.landing import land_lines
from sensorlake.sources.raw_csv import read_raw, write_raw
from sensorlake.sources.store import SampleStore
from sensorlake.sources.tables import read_history, read_landing_lines, read_uploads
from sensorlake.streaming.ingest import ingest_backlog


def _ingest_folders(spark: SparkSession) -> tuple[str, str, str]:
    work_dir = unique_work_folder(spark, "ingest")
    return f"{work_dir}/landing", f"{work_dir}/store", f"{work_dir}/checkpoint"


def _daily_totals(samples: DataFrame, *by: str) -> DataFrame:
    return samples.groupBy(day_no().alias("day_no"), *by).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("veh_id").alias("vehicles"),
        F.sum("speed_kmh").alias("speed_sum"),
    )


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical samples that pass the data quality rule."""
    return clean(read_history(spark, data_dir))


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived CSV files, stream them into a store and return the stored samples."""
    landing_dir, store_dir, checkpoint_dir = _ingest_folders(spark)
    land_lines(read_landing_lines(spark, data_dir), landing_dir)
    ingest_backlog(spark, landing_dir, store_dir, checkpoint_dir)
    return SampleStore(spark, store_dir).samples()


def _median_file_name(lines: DataFrame) -> str | None:
    """Return the lower median of the distinct file names, or None if there are none."""
    file_names = with_row_index(
        lines.select("file_name").distinct(), ["file_name"], "place"
    )
    first_half = file_names.where(2 * F.col("place") < file_names.count())
    return first_half.agg(F.max("file_name")).first()[0]


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate restarts by ingesting three times from one checkpoint; return per-file run totals.

    The first half of the files lands before run 1 and the rest before run 2. Run 3 has no new input.
    """
    landing_dir, store_dir, checkpoint_dir = _ingest_folders(spark)
    lines = read_landing_lines(spark, data_dir)
    in_first_half = F.col("file_name") <= _median_file_name(lines)
    land_lines(lines.where(in_first_half), landing_dir)
    ingest_backlog(spark, landing_dir, store_dir, checkpoint_dir, run_no=1)
    land_lines(lines.where(~in_first_half), landing_dir)
    ingest_backlog(spark, landing_dir, store_dir, checkpoint_dir, run_no=2)
    ingest_backlog(spark, landing_dir, store_dir, checkpoint_dir, run_no=3)
    return (
        SampleStore(spark, store_dir)
        .read()
        .groupBy("file_name", "run_no")
        .agg(F.count("*").alias("stored_rows"), F.sum("speed_kmh").alias("speed_sum"))
    )


def landing_to_vehicle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: land the CSV files, ingest them and summarize each vehicle."""
    with SensorLake(spark, *_ingest_folders(spark)) as lake:
        land_lines(read_landing_lines(spark, data_dir), lake.landing)
        lake.catch_up()
        return vehicle_summary(SampleStore(spark, lake.store).samples())


def raw_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV files to a raw folder and load them by header name, without cleaning."""
    raw_dir = unique_work_folder(spark, "raw")
    land_lines(read_landing_lines(spark, data_dir), raw_dir)
    return read_raw(spark, raw_dir)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid CSV lines and return the quarantined lines with their rejection reasons."""
    work_dir = unique_work_folder(spark, "strict-load")
    store = SampleStore(spark, f"{work_dir}/store")
    quarantine = maintenance.quarantine_table(spark, f"{work_dir}/quarantine")
    maintenance.load_with_quarantine(
        read_landing_lines(spark, data_dir), store, quarantine
    )
    return quarantine.read()


def _choose_source_or_none(spark: SparkSession, store: str, raw_history: str) -> str:
    try:
        return choose_source(spark, store, raw_history)
    except NoDataAvailable:
        return "none"


def _summarize_source(
    spark: SparkSession, source: str, store: str, raw_history: str
) -> DataFrame:
    """Return one row with the name and summary statistics of the source these paths resolve to."""
    if source == "none":
        return spark.sql("SELECT 'none' AS source")
    return read_samples(spark, store, raw_history).agg(
        F.lit(source).alias("source"),
        F.count("*").alias("row_count"),
        F.count_distinct("veh_id").alias("total_vehicles"),
        F.count_distinct("trip").alias("total_trips"),
        round_half_up(F.avg("speed_kmh"), 2).alias("avg_speed"),
    )


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the source that reports read when the store is populated, empty or missing.

    The history is exported as raw CSV, and the populated store contains the cleaned uploads.
    """
    work_dir = unique_work_folder(spark, "fallback")
    raw_dir, populated_dir, empty_dir, missing_dir = (
        f"{work_dir}/{n}" for n in ("raw", "filled", "empty", "missing")
    )
    write_raw(read_history(spark, data_dir), raw_dir)
    SampleStore(spark, populated_dir).append(
        clean(read_uploads(spark, data_dir).select(*SAMPLE_COLUMNS))
    )
    HadoopPath(spark, empty_dir).make_folder()
    scenarios = {
        "store_filled": (populated_dir, raw_dir),
        "store_empty": (empty_dir, raw_dir),
        "store_missing": (missing_dir, raw_dir),
        "nothing": (missing_dir, missing_dir),
    }
    # Group scenarios by resolved source so each source is scanned only once.
    scenarios_by_source = defaultdict(list)
    for name, paths in scenarios.items():
        scenarios_by_source[_choose_source_or_none(spark, *paths)].append(name)
    summaries = []
    for source, names in scenarios_by_source.items():
        summary = _summarize_source(spark, source, *scenarios[names[0]])
        summaries.append(
            summary.select(F.explode(F.lit(names)).alias("situation"), "*")
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)


def clean_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a store with cleaned history and total stored and dropped rows by day and outcome."""
    work_dir = unique_work_folder(spark, "backfill")
    store = SampleStore(spark, f"{work_dir}/store")
    dropped_table = maintenance.dropped_samples_table(spark, f"{work_dir}/dropped")
    maintenance.backfill(read_history(spark, data_dir), store, dropped_table)
    stored_df = store.samples().withColumn("outcome", F.lit("stored"))
    return _daily_totals(stored_df.unionByName(dropped_table.read()), "outcome")


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history, upsert the uploads and return every row with its merge action."""
    work_dir = unique_work_folder(spark, "upsert")
    store = SampleStore(spark, f"{work_dir}/store")
    store.replace(nullify_non_finite_readings(read_history(spark, data_dir)))
    keyless_table = maintenance.keyless_uploads_table(spark, f"{work_dir}/keyless")
    maintenance.merge_uploads(read_uploads(spark, data_dir), store, keyless_table)
    return store.read().select("action", *SAMPLE_COLUMNS).fillna({"action": "kept"})


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned uploads by ingestion date and compare daily row counts across compaction."""
    store = SampleStore(spark, unique_work_folder(spark, "compaction"))
    uploads = clean(read_uploads(spark, data_dir))
    store.append_each(
        uploads.select(*SAMPLE_COLUMNS, ingestion_date().alias("night")), "night"
    )
    grouped_by_day = store.samples().groupBy(day_no().alias("day"))
    before_df = checkpoint(grouped_by_day.agg(F.count("*").alias("rows_before")))
    maintenance.compact(store)
    after_df = _daily_totals(store.samples()).withColumnRenamed(
        "row_count", "rows_after"
    )
    return after_df.join(before_df, F.col("day_no").eqNullSafe(F.col("day"))).select(
        "day_no", "rows_before", "rows_after", "vehicles", "speed_sum"
    )


def trip_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trip summaries from the history, refresh those affected by uploads and return all."""
    table = maintenance.trip_summary_table(
        spark, unique_work_folder(spark, "trip-summaries")
    )
    history = read_history(spark, data_dir)
    maintenance.build_trip_summaries(history, table)
    maintenance.refresh_trip_summaries(history, read_uploads(spark, data_dir), table)
    return table.read()
