"""The listing-cleaning job, with each of its steps also exposed as a standalone query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tablewright.functions.numbers import snap_to_nearest_level, parse_number
from tablewright.operators.imputation import fill_constants
from tablewright.operators.outliers import audit_outlier_steps
from tablewright.operators.profile import describe_columns
from tablewright.operators.scatter import scatter_counts
from tablewright.plans.listings.cleaner import (
    SPECIFICATIONS,
    STANDARD_CYLINDERS,
    ListingCleaner,
    fit_price_scaler,
    filter_valid_prices,
    fit_fill_values,
    parse_listings,
    parse_prices,
    parse_specifications,
)
from tablewright.session import run_concurrently
from tablewright.sources.catalog import CLEANED_LISTINGS, LISTINGS
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import stage_to_parquet

KEY = LISTINGS.key
CLEANED_FILES = "cleaned.csv"
_PRICE_CHARTS = [(name, "price_z") for name in SPECIFICATIONS]


def parse_and_fit(listings_df: DataFrame) -> tuple[DataFrame, ListingCleaner]:
    """Parse the listings and fit a cleaner, staging to Parquet because fitting takes several single-column passes."""
    parsed_df = stage_to_parquet(parse_listings(listings_df))
    return parsed_df, ListingCleaner.fit(parsed_df)


def drop_descriptions(listings_df: DataFrame) -> DataFrame:
    """Drop the descriptive columns that the cleaning rules do not use."""
    return listings_df.drop("car_name", "brand", "country")


def clean_listings(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Clean scraped listings, write the price models' training table to ``cleaned.csv``, and return it as read back.

    Also writes ``input_profile``, and scatter data of price against each specification before and after outlier removal.
    """
    listings_df = LISTINGS.read(spark, input_path)
    parsed_df, cleaner = parse_and_fit(listings_df)
    untrimmed_df = filter_valid_prices(cleaner.complete(parsed_df))
    cleaned_df = cleaner.clean(parsed_df)
    output = OutputFolder(spark, output_dir)
    write_tasks = {
        "cleaned": lambda: output.write_csv(
            CLEANED_FILES, cleaned_df.select(*CLEANED_LISTINGS.schema.names)
        ),
        "profile": lambda: output.write("input_profile", describe_columns(listings_df)),
        "before": lambda: output.write(
            "price_points_before_trimming", scatter_counts(untrimmed_df, _PRICE_CHARTS)
        ),
        "after": lambda: output.write(
            "price_points_after_trimming", scatter_counts(cleaned_df, _PRICE_CHARTS)
        ),
    }
    return run_concurrently(spark, write_tasks)["cleaned"]


def train_listing_cleaner(
    spark: SparkSession, input_path: str, model_path: str
) -> None:
    """Fit the fill values, price scaler and outlier bounds on a listings table, and save them for streaming jobs."""
    _, cleaner = parse_and_fit(drop_descriptions(LISTINGS.read(spark, input_path)))
    cleaner.save(spark, model_path)


def listings_clean_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``clean_listings`` on a data directory."""
    return clean_listings(spark, LISTINGS.path_in(data_dir), output_dir)


def split_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listing's price into currency code and amount; both are null if the price cannot be parsed."""
    return parse_prices(LISTINGS.load(spark, data_dir)).select(
        KEY, "currency", "amount"
    )


def convert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings without a valid price, then convert the remaining prices to USD and standardise them."""
    parsed_df = parse_prices(LISTINGS.load(spark, data_dir))
    price_z = fit_price_scaler(parsed_df).scaled("price_usd")
    return filter_valid_prices(parsed_df).select(
        KEY, "currency", "amount", "price_usd", price_z.alias("price_z")
    )


def parse_listing_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's specifications into numbers, without imputation."""
    return parse_specifications(LISTINGS.load(spark, data_dir)).select(
        KEY, *SPECIFICATIONS
    )


def impute_listing_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's specifications and impute missing or unparseable values with integer means."""
    parsed_df = parse_listing_specs(spark, data_dir)
    return fill_constants(parsed_df, fit_fill_values(parsed_df))


def snap_cylinders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each listing's cylinder count to the nearest standard count."""
    cylinders_df = LISTINGS.load(spark, data_dir).select(
        KEY, parse_number(col("cylinder"), padded=True).alias("cylinder")
    )
    return cylinders_df.withColumn(
        "snapped", snap_to_nearest_level(col("cylinder"), STANDARD_CYLINDERS)
    )


def iqr_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the IQR bounds of each outlier-removal step and how many listings remain after it."""
    parsed_df, cleaner = parse_and_fit(
        drop_descriptions(LISTINGS.load(spark, data_dir))
    )
    return audit_outlier_steps(
        filter_valid_prices(cleaner.complete(parsed_df)), cleaner.fences
    )


def listing_losses_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by market and cleaning outcome (kept, or the drop reason) to reveal selection bias."""
    parsed_df, cleaner = parse_and_fit(
        LISTINGS.load(spark, data_dir).drop("car_name", "brand")
    )
    outcomes_df = cleaner.complete(parsed_df).select(
        "country", cleaner.outcome().alias("outcome")
    )
    return outcomes_df.groupBy("country", "outcome").agg(count("*").alias("n_listings"))
