"""Feature definitions, train/test splits and exploratory plot data for the tissue samples."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from tablewright.operators.distributions import estimate_density_curves
from tablewright.operators.encoding import extract_vector_elements
from tablewright.operators.scatter import POINT_COLUMNS, scatter_points
from tablewright.operators.splits import FOLD, SPLIT, Split, split_rows
from tablewright.sources.catalog import CELL_SAMPLES
from tablewright.sources.paths import is_csv
from tablewright.sources.tables import Table

KEY = CELL_SAMPLES.key
LABEL = "target"
N_FOLDS = 5

# Cell nucleus measurements. The feature vector holds the means, then the errors, then the worst values.
MEASUREMENTS = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
FEATURE_NAMES = tuple(
    template.format(name)
    for template in ("mean_{}", "{}_error", "worst_{}")
    for name in MEASUREMENTS
)
EXPLORED_FEATURES = ("mean_radius", "mean_texture", "mean_smoothness", "mean_symmetry")


def read_samples(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Read samples from Parquet with a ``features`` array, or from CSV with one named column per feature."""
    feature_fields = (
        [f"{name} double" for name in FEATURE_NAMES]
        if is_csv(path)
        else ["features array<double>"]
    )
    schema_fields = [
        f"{KEY} bigint",
        *feature_fields,
        *([f"{LABEL} int"] if labelled else []),
    ]
    samples = Table(CELL_SAMPLES.name, ", ".join(schema_fields)).read(spark, path)
    return (
        samples.withColumn("features", array(*FEATURE_NAMES)).drop(*FEATURE_NAMES)
        if is_csv(path)
        else samples
    )


def expand_feature_vector(
    samples: DataFrame, feature_names: tuple[str, ...] = FEATURE_NAMES
) -> DataFrame:
    """Replace the feature vector with one column per requested feature."""
    return samples.select(
        KEY,
        *extract_vector_elements(
            "features", {name: FEATURE_NAMES.index(name) for name in feature_names}
        ),
        LABEL,
    )


def build_pair_plot_points(samples: DataFrame) -> DataFrame:
    """Return one labelled scatter point per sample for each pair of ``EXPLORED_FEATURES``."""
    feature_pairs = list(combinations(EXPLORED_FEATURES, 2))
    points = scatter_points(
        expand_feature_vector(samples, EXPLORED_FEATURES),
        feature_pairs,
        keep=[KEY, LABEL],
    )
    return points.select(KEY, *POINT_COLUMNS, LABEL)


def compute_class_densities(samples: DataFrame) -> DataFrame:
    """Return a kernel density estimate per class for each of ``EXPLORED_FEATURES``."""
    return estimate_density_curves(
        expand_feature_vector(samples, EXPLORED_FEATURES), EXPLORED_FEATURES, LABEL
    )


def split_samples(samples: DataFrame, n_folds: int = 0) -> Split:
    """Split samples 80/20 into train and test sets, optionally with folds stratified by label."""
    return split_rows(
        samples,
        KEY,
        test_share=0.2,
        n_folds=n_folds,
        stratify_folds_by=LABEL if n_folds else None,
    )


def load_split(spark: SparkSession, data_dir: str, n_folds: int = 0) -> Split:
    """Load the samples from ``data_dir`` and split them into train and test sets."""
    return split_samples(CELL_SAMPLES.load(spark, data_dir), n_folds)


def labelled_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples with one named column per feature."""
    return expand_feature_vector(CELL_SAMPLES.load(spark, data_dir))


def class_pair_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter points for a pair plot of the four ``EXPLORED_FEATURES``."""
    return build_pair_plot_points(CELL_SAMPLES.load(spark, data_dir))


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-class density curves for the diagonal of the pair plot."""
    return compute_class_densities(CELL_SAMPLES.load(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample to the train or test set."""
    return load_split(spark, data_dir).rows.select(KEY, LABEL, SPLIT)


def stratified_fold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training sample to one of five folds, stratified by label."""
    return load_split(spark, data_dir, N_FOLDS).train.select(KEY, LABEL, FOLD)
