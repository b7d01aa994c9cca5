"""Key and numeric column definitions for the registrations table."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.imputation import drop_incomplete
from tablewright.sources.catalog import REGISTRATIONS

KEY = REGISTRATIONS.key
NUMERIC_COLUMNS = (
    "postal_code",
    "model_year",
    "electric_range",
    "base_msrp",
    "legislative_district",
    "dol_vehicle_id",
    "census_tract",
)


def load_complete_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registrations that have no missing values. Duplicate rows are kept."""
    return drop_incomplete(REGISTRATIONS.load(spark, data_dir))
