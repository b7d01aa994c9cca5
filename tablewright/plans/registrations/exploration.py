"""Exploratory analysis of registrations: counts by make, model, location and year, and range and price distributions.

Rankings, geographic queries and yearly counts use only registrations with no missing values. Distributions use
every row that has the plotted values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from tablewright.operators import frequencies
from tablewright.operators.distributions import BoxPlots, histogram
from tablewright.operators.frequencies import COUNT_COLUMN, roll_up, value_counts
from tablewright.operators.scatter import sample_scatter_points, scatter_counts
from tablewright.operators.spatial import join_points_to_regions, with_coordinates
from tablewright.plans.registrations.columns import KEY, load_complete_registrations
from tablewright.sources.catalog import REGIONS, REGISTRATIONS
from tablewright.sources.scratch import checkpoint

N_TOP_MODELS = 15
N_TOP_CITIES = 10
N_MAKES_IN_TOP_CITIES = 15
N_TOP_MAKES = 5
# Far below any real count, so that regions with no vehicles stand out on a choropleth map.
NO_VEHICLES_SENTINEL = -10_000

HISTOGRAM_COLUMNS = ("electric_range", "model_year")
SCATTER_PAIRS = (
    ("model_year", "electric_range"),
    ("electric_range", "base_msrp"),
    ("model_year", "base_msrp"),
)
BOX_PLOTS = {"make": ("electric_range",), "legislative_district": ("electric_range",)}

VEHICLE_COUNT_COLUMN = "n_vehicles"


def compute_model_shares(counts: DataFrame) -> DataFrame:
    """Rank the top (make, model) pairs with pie chart labels, grouping the rest into a final "Other Models" row."""
    shares_df = frequencies.top_k_counts_with_other(
        counts, ["make", "model"], N_TOP_MODELS, ["Other Models", ""]
    )
    label = concat(
        "make", lit(": "), when(col("model") == "", " ").otherwise(col("model"))
    )
    vehicle_count = col(COUNT_COLUMN).alias(VEHICLE_COUNT_COLUMN)
    return shares_df.select(
        "rank_no",
        "make",
        "model",
        label.alias("label"),
        vehicle_count,
        "percent_share",
        "is_rest",
    )


def leading_cities(counts: DataFrame, n_cities: int = N_TOP_CITIES) -> DataFrame:
    """Rank the top cities by vehicle count."""
    return frequencies.top_k_counts(counts, ["city"], n_cities).withColumnRenamed(
        COUNT_COLUMN, VEHICLE_COUNT_COLUMN
    )


def makes_in_leading_cities(
    counts: DataFrame,
    n_cities: int = N_TOP_CITIES,
    n_makes: int = N_MAKES_IN_TOP_CITIES,
) -> DataFrame:
    """Cross-tabulate the top cities against the top makes within those cities."""
    crosstab_df = frequencies.top_k_crosstab(counts, "city", "make", n_cities, n_makes)
    return crosstab_df.withColumnRenamed(COUNT_COLUMN, VEHICLE_COUNT_COLUMN)


def count_vehicles_by_year(counts: DataFrame) -> DataFrame:
    """Count vehicles per model year."""
    return roll_up(counts, ["model_year"]).withColumnRenamed(
        COUNT_COLUMN, VEHICLE_COUNT_COLUMN
    )


def count_top_makes_by_year(counts: DataFrame) -> DataFrame:
    """Count vehicles per model year for the overall top makes."""
    return frequencies.top_k_trend(
        counts, "model_year", "make", N_TOP_MAKES
    ).withColumnRenamed(COUNT_COLUMN, VEHICLE_COUNT_COLUMN)


def count_vehicles_by_region_name(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Count vehicles per region by joining region name to city; unmatched regions get ``NO_VEHICLES_SENTINEL``."""
    joined_df = regions.join(
        roll_up(counts, ["city"]), col("region_name") == col("city"), "left"
    )
    vehicle_count = coalesce(COUNT_COLUMN, lit(NO_VEHICLES_SENTINEL)).alias(
        "vehicle_count"
    )
    return joined_df.select("region_id", "region_name", "boundary", vehicle_count)


def count_vehicles_by_region_boundary(
    registrations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Count vehicles per region using a spatial join.

    Many vehicles share a location, so rows are pre-aggregated to parse and join each location only once.
    """
    locations_df = with_coordinates(
        value_counts(registrations, ["vehicle_location"]), "vehicle_location"
    )
    matched_df = join_points_to_regions(
        locations_df.drop("vehicle_location"), regions, "region_id", "boundary"
    )
    region_counts_df = regions.join(
        roll_up(matched_df, ["region_id"]), "region_id", "left"
    )
    return region_counts_df.select(
        "region_id",
        "region_name",
        coalesce(COUNT_COLUMN, lit(0)).alias(VEHICLE_COUNT_COLUMN),
    )


def extract_coordinates(registrations: DataFrame) -> DataFrame:
    """Return each registration's longitude and latitude, or nulls if its location cannot be parsed."""
    return with_coordinates(registrations, "vehicle_location").select(
        KEY, "longitude", "latitude"
    )


def _counts(spark: SparkSession, data_dir: str, *group_cols: str) -> DataFrame:
    return value_counts(load_complete_registrations(spark, data_dir), group_cols)


def model_popularity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of the fifteen most registered models, plus one row for all other models."""
    return compute_model_shares(_counts(spark, data_dir, "make", "model")).drop(
        "is_rest"
    )


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cities with the most vehicles."""
    return leading_cities(_counts(spark, data_dir, "city"))


def top_city_make_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles by city and make for the top fifteen makes within the top ten cities."""
    return makes_in_leading_cities(checkpoint(_counts(spark, data_dir, "city", "make")))


def rows_of_top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the complete registrations to the five most frequent makes."""
    return frequencies.filter_top_k_values(
        load_complete_registrations(spark, data_dir), "make", N_TOP_MAKES
    )


def model_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per model year to show adoption over time."""
    return count_vehicles_by_year(_counts(spark, data_dir, "model_year"))


def top_make_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per model year for the five most frequent makes."""
    return count_top_makes_by_year(
        checkpoint(_counts(spark, data_dir, "model_year", "make"))
    )


def region_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return choropleth map data: each region's boundary and the vehicle count of the city with the same name."""
    return count_vehicles_by_region_name(
        _counts(spark, data_dir, "city"), REGIONS.load(spark, data_dir)
    )


def vehicle_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse longitude and latitude from the vehicle location string."""
    return extract_coordinates(load_complete_registrations(spark, data_dir))


def vehicle_points_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles located inside or on the boundary of each region."""
    return count_vehicles_by_region_boundary(
        load_complete_registrations(spark, data_dir), REGIONS.load(spark, data_dir)
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twenty-bin histograms of electric range and model year."""
    return histogram(REGISTRATIONS.load(spark, data_dir), HISTOGRAM_COLUMNS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles, whiskers and outlier counts of electric range per make and per district."""
    return (
        BoxPlots.of(REGISTRATIONS.load(spark, data_dir), KEY, BOX_PLOTS)
        .statistics()
        .drop("column_name")
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registrations whose electric range is an outlier for their make or district."""
    outliers_df = BoxPlots.of(
        REGISTRATIONS.load(spark, data_dir), KEY, BOX_PLOTS
    ).outliers()
    return outliers_df.select(
        "group_column", KEY, "group_value", col("value").alias("electric_range"), "side"
    )


def scatter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct points and their counts for the scatter plots of model year, range and price."""
    return scatter_counts(REGISTRATIONS.load(spark, data_dir), SCATTER_PAIRS)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 registrations for each scatter plot."""
    return sample_scatter_points(
        REGISTRATIONS.load(spark, data_dir), KEY, SCATTER_PAIRS
    )
