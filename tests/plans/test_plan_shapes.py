"""Check physical plans for column pruning, predicate pushdown and unnecessary shuffles."""

import re

import pytest

from tablewright.plans.listings import cleaning
from tablewright.plans.logs import quality
from tablewright.plans.prices import design, models
from tablewright.plans.registrations import exploration, preparation
from tablewright.plans.tissue import samples
from tests.support import physical_plan

ROW_LEVEL_JOBS = [
    preparation.impute_mean_mode,
    preparation.scale_z_score,
    preparation.one_hot_make_model,
    exploration.rows_of_top_makes,
    exploration.box_outliers,
    cleaning.impute_listing_specs,
    design.scaled_design_matrix,
    models.actual_vs_predicted,
]
SCANNED_COLUMNS = {
    design.kfold_assign: {"car_id"},
    samples.stratified_fold_assign: {"sample_id", "target"},
    cleaning.convert_prices: {"listing_id", "price"},
    exploration.histograms: {"model_year", "electric_range"},
    exploration.scatter_sample: {"row_id", "model_year", "electric_range", "base_msrp"},
    quality.classification_metrics: {"model", "target", "predicted"},
}


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", ROW_LEVEL_JOBS, ids=name_of)
def test_row_level_jobs_use_no_shuffle_or_python_udf(spark, data_dir, query):
    assert not re.search(
        r"\bExchange|Python|InArrow", physical_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize("query", SCANNED_COLUMNS, ids=name_of)
def test_single_scan_reads_only_required_columns(spark, data_dir, query):
    [scan] = re.findall(
        r"FileScan parquet \[(.*?)\]", physical_plan(query(spark, data_dir))
    )
    assert set(re.findall(r"(\w+)#", scan)) == SCANNED_COLUMNS[query]


def test_iqr_filter_is_pushed_down_to_scan(spark, data_dir):
    assert "GreaterThanOrEqual(electric_range" in physical_plan(
        preparation.iqr_filter(spark, data_dir)
    )


@pytest.mark.parametrize(
    ("query", "dear_step"),
    [
        (design.kfold_assign, "md5("),
        (models.polynomial_sweep, "_evaluate("),
    ],
)
def test_expensive_expression_is_evaluated_once(spark, data_dir, query, dear_step):
    assert physical_plan(query(spark, data_dir)).count(dear_step) == 1


def test_roc_auc_scans_once_and_reuses_exchange(spark, data_dir):
    auc_df = quality.roc_auc(spark, data_dir)
    auc_df.collect()
    final_plan = physical_plan(auc_df).split("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan
