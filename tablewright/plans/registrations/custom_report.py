"""Configurable registrations report that runs only the requested analyses."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.columns import numeric_columns, require_columns
from tablewright.operators.correlation import METHODS, correlations, strong_pairs
from tablewright.operators.distributions import BoxPlots, histogram
from tablewright.operators.frequencies import value_counts
from tablewright.operators.imputation import drop_incomplete
from tablewright.operators.scatter import scatter_counts
from tablewright.plans.registrations import exploration
from tablewright.plans.registrations.columns import KEY, NUMERIC_COLUMNS
from tablewright.sources.catalog import REGISTRATIONS
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import checkpoint, stage_to_parquet


@dataclass(frozen=True)
class ReportSettings:
    """Report configuration. ``box_plots`` maps each grouping column to the numeric columns to plot."""

    correlation_method: str = "pearson"
    correlation_threshold: float = 0.8
    n_cities: int = exploration.N_TOP_CITIES
    n_makes: int = exploration.N_MAKES_IN_TOP_CITIES
    histograms: Sequence[str] = ()
    box_plots: Mapping[str, Sequence[str]] = field(default_factory=dict)
    scatter_pairs: Sequence[tuple[str, str]] = ()

    def check(self, registrations: DataFrame) -> None:
        """Validate the settings against the schema, raising ``ValueError`` before anything is computed or written."""
        if self.correlation_method not in METHODS:
            raise ValueError(
                f"Unknown correlation method {self.correlation_method!r}; choose one of {tuple(METHODS)}"
            )
        if min(self.n_cities, self.n_makes) < 0:
            raise ValueError("The numbers of cities and makes cannot be negative")
        require_columns(registrations, self.box_plots)
        plot_columns = [
            name
            for names in (
                self.histograms,
                *self.box_plots.values(),
                *self.scatter_pairs,
            )
            for name in names
        ]
        require_columns(
            registrations.select(*numeric_columns(registrations)), plot_columns
        )

    def sections(
        self, registrations: DataFrame, complete_df: DataFrame, counts: DataFrame
    ) -> dict[str, partial]:
        """Return a builder for each configured output table; ``counts`` holds vehicle counts by city and make."""
        builders = {
            "correlation": partial(
                correlations, complete_df, NUMERIC_COLUMNS, self.correlation_method
            ),
            "city_makes": partial(
                exploration.makes_in_leading_cities, counts, self.n_cities, self.n_makes
            ),
            "cities": partial(exploration.leading_cities, counts, self.n_cities),
        }
        if any(self.box_plots.values()):
            builders["box_statistics"] = partial(
                _compute_box_statistics, registrations, self.box_plots
            )
        if self.histograms:
            builders["histograms"] = partial(histogram, registrations, self.histograms)
        if self.scatter_pairs:
            builders["scatter_points"] = partial(
                scatter_counts, registrations, list(map(tuple, self.scatter_pairs))
            )
        return builders


def _compute_box_statistics(
    registrations: DataFrame, plots: Mapping[str, Sequence[str]]
) -> DataFrame:
    return BoxPlots.of(registrations, KEY, plots).statistics()


def _unpivot_statistics(
    df: DataFrame, section: str, item_col: str, detail_col: str
) -> DataFrame:
    """Unpivot all columns except ``item_col`` and ``detail_col`` into (``statistic``, ``figure``) rows."""
    value_columns = [
        col(name).cast("double")
        for name in df.columns
        if name not in (item_col, detail_col)
    ]
    id_columns = {
        "section": lit(section),
        "item": col(item_col),
        "detail": col(detail_col).cast("string"),
    }
    wide_df = df.select(
        *(column.alias(name) for name, column in id_columns.items()), *value_columns
    )
    return wide_df.unpivot(list(id_columns), None, "statistic", "figure")


def report_on_registrations(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Write the configured analyses and return the ``figures`` table of (section, item, detail, statistic, figure).

    Always writes ``correlation``, ``strong_correlations``, ``cities`` and ``city_makes``, computed from registrations
    with no missing values. The optional ``histograms``, ``box_statistics`` and ``scatter_points`` use every row that
    has the plotted values.
    """
    registrations = REGISTRATIONS.read(spark, input_path)
    settings.check(registrations)
    complete_df = stage_to_parquet(
        drop_incomplete(registrations).select(*NUMERIC_COLUMNS, "city", "make")
    )
    counts = checkpoint(value_counts(complete_df, ["city", "make"]))
    output = OutputFolder(spark, output_dir)
    tables = output.write_all(settings.sections(registrations, complete_df, counts))
    strong_pairs_df = output.write(
        "strong_correlations",
        strong_pairs(tables["correlation"], settings.correlation_threshold),
    )

    sections = [
        _unpivot_statistics(strong_pairs_df, "correlation", "column_a", "column_b"),
        _unpivot_statistics(
            tables["city_makes"].select(
                "city", "make", exploration.VEHICLE_COUNT_COLUMN
            ),
            "city_makes",
            "city",
            "make",
        ),
    ]
    if settings.histograms:
        sections.append(
            _unpivot_statistics(
                tables["histograms"], "histogram", "column_name", "bin_no"
            )
        )
    for group_col in filter(settings.box_plots.get, settings.box_plots):
        box_stats_df = (
            tables["box_statistics"]
            .where(col("group_column") == group_col)
            .drop("group_column")
        )
        sections.append(
            _unpivot_statistics(
                box_stats_df, f"box_{group_col}", "column_name", "group_value"
            )
        )
    return output.write("figures", reduce(DataFrame.unionByName, sections))


def registrations_custom_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the report with preset settings.

    Covers Spearman correlations, the top five makes in the top 25 cities, histograms of price and vehicle ID, and
    box plots of range, price and model year by city and by vehicle type.
    """
    settings = ReportSettings(
        correlation_method="spearman",
        correlation_threshold=0.5,
        n_cities=25,
        n_makes=5,
        histograms=["base_msrp", "dol_vehicle_id"],
        box_plots=dict.fromkeys(
            ["city", "ev_type"], ("electric_range", "base_msrp", "model_year")
        ),
    )
    return report_on_registrations(
        spark, REGISTRATIONS.path_in(data_dir), output_dir, settings
    )
