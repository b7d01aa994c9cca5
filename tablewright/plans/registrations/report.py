"""Build the full exploratory data analysis report for the registrations in one run."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.operators.correlation import strong_pairs
from tablewright.operators.frequencies import value_counts
from tablewright.operators.imputation import drop_incomplete
from tablewright.operators.profile import summary_statistics
from tablewright.plans.registrations import exploration
from tablewright.plans.registrations.columns import KEY, NUMERIC_COLUMNS
from tablewright.plans.registrations.custom_report import ReportSettings
from tablewright.plans.registrations.exploration import VEHICLE_COUNT_COLUMN
from tablewright.sources.catalog import REGIONS, REGISTRATIONS
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import stage_to_parquet

DEFAULT_REPORT_SETTINGS = ReportSettings(
    histograms=exploration.HISTOGRAM_COLUMNS,
    box_plots=exploration.BOX_PLOTS,
    scatter_pairs=exploration.SCATTER_PAIRS,
)


def _select_metric_rows(
    section: str,
    df: DataFrame,
    item_column: str | None,
    detail_column: str | None,
    value_column: str = VEHICLE_COUNT_COLUMN,
) -> DataFrame:
    item_expr, detail_expr = (
        col(name).cast("string") if name else lit("")
        for name in (item_column, detail_column)
    )
    return df.select(
        lit(section).alias("section"),
        item_expr.alias("item"),
        detail_expr.alias("detail"),
        col(value_column).cast("double").alias("figure"),
    )


def _build_report_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the key metrics of the report sections into one long-format DataFrame."""
    statistics = tables["summary"].unpivot(
        "column_name", ["mean", "median", "stddev"], "statistic", "value"
    )
    correlations = tables["correlation"].where(col("column_a") != col("column_b"))
    sections = [
        _select_metric_rows("summary", statistics, "column_name", "statistic", "value"),
        _select_metric_rows(
            "correlation", correlations, "column_a", "column_b", "coefficient"
        ),
        _select_metric_rows(
            "models", tables["models"].where(~col("is_rest")), "make", "model"
        ),
        _select_metric_rows(
            "other_models", tables["models"].where("is_rest"), None, None
        ),
        _select_metric_rows("cities", tables["cities"], "city", None),
        _select_metric_rows(
            "city_makes",
            tables["city_makes"].where(col(VEHICLE_COUNT_COLUMN) > 0),
            "city",
            "make",
        ),
        _select_metric_rows("years", tables["years"], "model_year", None),
        _select_metric_rows("year_makes", tables["year_makes"], "model_year", "make"),
    ]
    return reduce(DataFrame.unionByName, sections)


def explore_registrations(
    spark: SparkSession,
    input_path: str,
    regions_path: str,
    output_dir: str | None = None,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
) -> DataFrame:
    """Write one table per report section, and return the ``digest`` table as (section, item, detail, figure).

    Dropping incomplete rows scans every column, so the result is materialised once. All count-based sections
    then share a single pre-aggregated table.
    """
    registrations = REGISTRATIONS.read(spark, input_path)
    regions = REGIONS.read(spark, regions_path)
    settings.check(registrations)
    required_columns = [
        KEY,
        *NUMERIC_COLUMNS,
        "city",
        "make",
        "model",
        "vehicle_location",
    ]
    complete_rows = stage_to_parquet(
        drop_incomplete(registrations).select(*required_columns)
    )
    counts = stage_to_parquet(
        value_counts(complete_rows, ["city", "make", "model", "model_year"])
    )
    output = OutputFolder(spark, output_dir)
    tables = output.write_all(
        {
            **settings.sections(registrations, complete_rows, counts),
            "summary": lambda: summary_statistics(complete_rows, NUMERIC_COLUMNS),
            "vehicle_points": lambda: exploration.extract_coordinates(complete_rows),
            "year_makes": lambda: exploration.count_top_makes_by_year(counts),
            "models": lambda: exploration.compute_model_shares(counts),
            "years": lambda: exploration.count_vehicles_by_year(counts),
            "region_vehicle_counts": lambda: exploration.count_vehicles_by_region_name(
                counts, regions
            ),
        }
    )
    strong_correlations = strong_pairs(
        tables["correlation"], settings.correlation_threshold
    )
    return output.write_all(
        {
            "digest": lambda: _build_report_summary(tables),
            "strong_correlations": lambda: strong_correlations,
        }
    )["digest"]


def registrations_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``explore_registrations`` on the registrations and regions in ``data_dir``."""
    return explore_registrations(
        spark, REGISTRATIONS.path_in(data_dir), REGIONS.path_in(data_dir), output_dir
    )
