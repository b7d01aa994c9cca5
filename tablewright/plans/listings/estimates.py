"""Predict a USD price for every scraped listing, using a model trained on the cleaned listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.functions.columns import double_literal
from tablewright.learning.linear import fit_least_squares
from tablewright.learning.moments import SplitMoments
from tablewright.operators.splits import SPLIT
from tablewright.plans.listings.cleaning import KEY, parse_and_fit, drop_descriptions
from tablewright.plans.prices.design import FEATURES, LABEL, train_validation_test_split
from tablewright.sources.catalog import LISTINGS
from tablewright.sources.outputs import OutputFolder

DROPPED = "dropped"


def estimate_listing_prices(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Fit least squares on the cleaned training listings and write ``estimates`` in USD for all listings.

    Listings dropped during cleaning are also scored, using their imputed but unclipped specifications, and get the
    split name 'dropped'. Estimates are null if there are no training rows or a specification has no parseable values.
    """
    parsed_df, cleaner = parse_and_fit(
        drop_descriptions(LISTINGS.read(spark, input_path))
    )
    split = train_validation_test_split(cleaner.clean(parsed_df), KEY)
    moments = SplitMoments.of(split, FEATURES, LABEL)
    prediction = double_literal(None)
    if moments.train.n_rows:
        prediction = cleaner.price_scaler.unscaled(
            "price_usd", fit_least_squares(moments).prediction()
        )
    dropped_df = (
        cleaner.complete(parsed_df)
        .where(cleaner.outcome() != "kept")
        .withColumn(SPLIT, lit(DROPPED))
    )
    listings_df = split.rows.unionByName(dropped_df, allowMissingColumns=True)
    estimates_df = listings_df.select(
        KEY, SPLIT, "price_usd", prediction.alias("estimated_usd")
    )
    return OutputFolder(spark, output_dir).write("estimates", estimates_df)


def listings_price_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``estimate_listing_prices`` on a data directory."""
    return estimate_listing_prices(spark, LISTINGS.path_in(data_dir), output_dir)
