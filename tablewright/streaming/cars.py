"""Streaming listing cleaning and price prediction using previously trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.learning.linear import LinearModel
from tablewright.plans.listings.cleaner import (
    SPECIFICATIONS,
    ListingCleaner,
    parse_listings,
)
from tablewright.plans.listings.cleaning import train_listing_cleaner
from tablewright.plans.prices.study import train_price_model
from tablewright.sources.catalog import LISTINGS, PRICED_CARS
from tablewright.sources.outputs import OutputFolder, has_parameters
from tablewright.streaming.sinks import AVAILABLE_NOW, StreamTrigger, append_to_table

CLEANED_TABLE = "cleaned_listings"
ESTIMATES_TABLE = "price_estimates"


def start_listing_cleaning(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_dir: str,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each incoming listing to ``cleaned_listings``, with ``outcome`` set to 'kept' or the rejection reason."""
    cleaner = ListingCleaner.load(spark, model_path)
    imputed_df = cleaner.complete(
        parse_listings(LISTINGS.read_stream(spark, input_path, pace.files_per_batch))
    )
    outcomes_df = imputed_df.select(
        LISTINGS.key, *SPECIFICATIONS, "price_z", cleaner.outcome().alias("outcome")
    )
    return append_to_table(
        outcomes_df, OutputFolder(spark, output_dir), CLEANED_TABLE, pace
    )


def start_price_scoring(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_dir: str,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a price prediction for each incoming car to ``price_estimates``."""
    cars_df = PRICED_CARS.read_stream(spark, input_path, pace.files_per_batch)
    predictions_df = cars_df.select(
        PRICED_CARS.key,
        LinearModel.load(spark, model_path).prediction().alias("predicted"),
    )
    return append_to_table(
        predictions_df, OutputFolder(spark, output_dir), ESTIMATES_TABLE, pace
    )


def stream_listing_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the cleaner on the listings in ``data_dir`` unless one is already saved, then clean them as a stream."""
    output = OutputFolder(spark, output_dir)
    listings_path = LISTINGS.path_in(data_dir)
    model_path = output.path("listing_cleaner")
    if not has_parameters(spark, model_path):
        train_listing_cleaner(spark, listings_path, model_path)
    start_listing_cleaning(
        spark, listings_path, model_path, output.root
    ).awaitTermination()
    return output.read(CLEANED_TABLE)


def stream_price_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a model on the training split in ``data_dir`` unless one is already saved, then score all cars as a stream."""
    output = OutputFolder(spark, output_dir)
    cars_path = PRICED_CARS.path_in(data_dir)
    model_path = output.path("price_model")
    if not has_parameters(spark, model_path):
        train_price_model(spark, cars_path, model_path)
    start_price_scoring(spark, cars_path, model_path, output.root).awaitTermination()
    return output.read(ESTIMATES_TABLE)
