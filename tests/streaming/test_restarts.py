"""Test that streaming results match the batch query given out-of-order input and a restart after a crash."""

from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tablewright.plans.exports.sql import REGISTRATIONS_CSV_INGEST
from tablewright.plans.listings.cleaning import train_listing_cleaner
from tablewright.sources import catalog
from tablewright.sources.outputs import OutputFolder
from tablewright.streaming import cars, monitoring, registrations, sql
from tablewright.streaming.sinks import (
    AVAILABLE_NOW,
    StreamTrigger,
    overwrite_snapshot_table,
    read_snapshot_table,
)
from tests.support import assert_matches_sql, collect_rows


def run_with_simulated_crash(table, data_dir, base_dir, start_stream):
    """Run a stream on a third of the rows, delete its commit log, then restart it with the remaining rows added."""
    rows = pq.read_table(table.path_in(data_dir))
    input_dir = base_dir / "inbox"
    output_dir = base_dir / "output"
    first_chunk, *remaining_chunks = np.array_split(
        np.random.default_rng(10).permutation(len(rows)), 3
    )
    input_dir.mkdir()
    pq.write_table(rows.take(first_chunk), input_dir / "first.parquet")
    start_stream(
        str(input_dir),
        output_dir=str(output_dir),
        pace=StreamTrigger(files_per_batch=1),
    ).awaitTermination()

    # Deleting the commit file simulates a crash after the micro-batch wrote its output but before it committed.
    [commits_dir] = output_dir.glob("*_progress/commits")
    for commit_file in commits_dir.iterdir():
        commit_file.unlink()
    for i, chunk in enumerate(remaining_chunks):
        pq.write_table(rows.take(chunk), input_dir / f"later_{i}.parquet")
    restarted_query = start_stream(
        str(input_dir),
        output_dir=str(output_dir),
        pace=StreamTrigger(files_per_batch=1),
    )
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [
        0,
        1,
        2,
    ]
    return output_dir


def test_failed_batch_leaves_previous_snapshot_readable(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output = OutputFolder(spark, tmp_path)
    spark.range(3).write.parquet(input_dir)
    validated_id = when(col("id") < 0, raise_error("negative id")).otherwise(col("id"))
    totals_df = (
        spark.readStream.schema("id bigint")
        .parquet(input_dir)
        .agg(F.sum(validated_id).alias("total"))
    )
    overwrite_snapshot_table(
        totals_df, output, "totals", AVAILABLE_NOW
    ).awaitTermination()
    spark.range(-1, 0).write.parquet(input_dir, mode="append")
    with pytest.raises(StreamingQueryException, match="negative id"):
        overwrite_snapshot_table(
            totals_df, output, "totals", AVAILABLE_NOW
        ).awaitTermination()
    assert collect_rows(read_snapshot_table(output, "totals", "total bigint")) == [(3,)]


def test_ingest(spark, data_dir, database, tmp_path):
    start_stream = partial(registrations.start_registration_ingest, spark)
    output_dir = run_with_simulated_crash(
        catalog.REGISTRATION_LINES, data_dir, tmp_path, start_stream
    )
    quality_df = registrations.read_file_quality(spark, output_dir)
    assert_matches_sql(quality_df, database, sql.FILE_QUALITY)
    assert_matches_sql(
        spark.read.parquet(str(output_dir / "registrations")).drop("batch_no"),
        database,
        REGISTRATIONS_CSV_INGEST,
    )
    assert (
        spark.read.parquet(str(output_dir / "quarantine")).count()
        == quality_df.toPandas().n_rejected.sum()
    )


def test_running_counts(spark, data_dir, database, tmp_path):
    start_stream = partial(registrations.start_make_year_counts, spark)
    output_dir = run_with_simulated_crash(
        catalog.REGISTRATIONS, data_dir, tmp_path, start_stream
    )
    assert_matches_sql(
        registrations.read_make_year_counts(spark, output_dir),
        database,
        sql.MAKE_YEAR_COUNTS,
    )


def test_daily_metrics(spark, data_dir, database, tmp_path):
    start_stream = partial(monitoring.start_daily_metrics, spark)
    output_dir = run_with_simulated_crash(
        catalog.CLASSIFIER_LOG, data_dir, tmp_path, start_stream
    )
    assert_matches_sql(
        monitoring.read_daily_metrics(spark, output_dir),
        database,
        sql.DAILY_CLASSIFIER_METRICS,
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_listing_cleaning(spark, data_dir, database, tmp_path):
    model_path = str(tmp_path / "model")
    train_listing_cleaner(spark, catalog.LISTINGS.path_in(data_dir), model_path)
    start_stream = partial(cars.start_listing_cleaning, spark, model_path=model_path)
    output_dir = run_with_simulated_crash(
        catalog.LISTINGS, data_dir, tmp_path, start_stream
    )
    assert_matches_sql(
        spark.read.parquet(str(output_dir / "cleaned_listings")),
        database,
        sql.CLEANED_LISTINGS,
    )


def test_price_scoring(spark, data_dir, tmp_path):
    expected = sorted(
        cars.stream_price_scoring(spark, data_dir, tmp_path / "at_once").collect()
    )
    assert (
        sorted(
            cars.stream_price_scoring(spark, data_dir, tmp_path / "at_once").collect()
        )
        == expected
    )
    model_path = str(tmp_path / "at_once" / "price_model")
    start_stream = partial(cars.start_price_scoring, spark, model_path=model_path)
    output_dir = run_with_simulated_crash(
        catalog.PRICED_CARS, data_dir, tmp_path, start_stream
    )
    assert (
        sorted(spark.read.parquet(str(output_dir / "price_estimates")).collect())
        == expected
    )


def test_stream_with_processing_time_trigger_stays_active(
    spark, data_dir, database, tmp_path
):
    source_path = catalog.REGISTRATIONS.path_in(data_dir)
    query = registrations.start_make_year_counts(
        spark, source_path, str(tmp_path), StreamTrigger(interval="200 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_matches_sql(
            registrations.read_make_year_counts(spark, tmp_path),
            database,
            sql.MAKE_YEAR_COUNTS,
        )
    finally:
        query.stop()
