"""Test the CLI jobs end to end on realistic user CSV files."""

import pandas as pd
import pytest

from tablewright import cli
from tablewright.plans.tissue.samples import FEATURE_NAMES
from tablewright.sources import catalog


def run_cli(spark, *argv):
    arguments = vars(cli.build_parser().parse_args(list(map(str, argv))))
    del arguments["master"], arguments["conf"]
    cli.run_job(spark, **arguments)


def export_csv(table, data_dir, path):
    """Write a table to CSV without its key column, using spreadsheet-style title-case headers."""
    rows = pd.read_parquet(table.path_in(data_dir)).drop(columns=table.key)
    rows.rename(columns=lambda name: name.replace("_", " ").title()).to_csv(
        path, index=False
    )
    return rows


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert "--input" in capsys.readouterr().out


def test_cleans_registrations_from_csv(spark, data_dir, tmp_path):
    export_csv(catalog.REGISTRATIONS, data_dir, tmp_path / "raw.csv")
    options = ["--scale", "base_msrp", "model_year", "--scaling-method", "z-score"]
    run_cli(
        spark,
        "clean-registrations",
        "--input",
        tmp_path / "raw.csv",
        "--output",
        tmp_path,
        *options,
    )
    cleaned = pd.concat(
        pd.read_csv(path) for path in (tmp_path / "cleaned.csv").glob("*.csv")
    )
    assert (
        len(cleaned) == len(pd.read_csv(tmp_path / "raw.csv").dropna())
        and cleaned.row_id.is_unique
    )
    assert cleaned[["base_msrp", "model_year"]].std(ddof=0).tolist() == pytest.approx(
        [1, 1]
    )


def test_cleans_listings_from_csv_and_writes_reports(spark, data_dir, tmp_path):
    export_csv(catalog.LISTINGS, data_dir, tmp_path / "raw.csv")
    run_cli(
        spark, "clean-listings", "--input", tmp_path / "raw.csv", "--output", tmp_path
    )
    cleaned_df = catalog.PRICED_CARS.read(spark, str(tmp_path / "cleaned.csv"))
    before, after = (
        pd.read_parquet(tmp_path / f"price_points_{stage}_trimming")
        for stage in ("before", "after")
    )
    assert before.n_rows.sum() > after.n_rows.sum() == 5 * cleaned_df.count()
    assert len(pd.read_parquet(tmp_path / "input_profile")) == 10


def test_profiles_arbitrary_csv(spark, data_dir, tmp_path):
    cars = export_csv(catalog.PRICED_CARS, data_dir, tmp_path / "cars.csv")
    run_cli(
        spark, "profile-csv", "--input", tmp_path / "cars.csv", "--output", tmp_path
    )
    medians = pd.read_parquet(tmp_path / "summary").set_index("column_name")["median"]
    assert len(medians) == 6 and medians["Price Z"] == pytest.approx(
        cars.price_z.median()
    )


def test_one_hot_columns_are_derived_from_input_vehicle_types(
    spark, data_dir, tmp_path
):
    table = pd.read_parquet(catalog.REGISTRATIONS.path_in(data_dir))
    table.replace({"ev_type": {"BEV": "Battery", "PHEV": "Plug-in hybrid"}}).to_parquet(
        tmp_path / "raw.parquet"
    )
    run_cli(
        spark,
        "clean-registrations",
        "--input",
        tmp_path / "raw.parquet",
        "--output",
        tmp_path,
    )
    cleaned = pd.concat(
        pd.read_csv(path) for path in (tmp_path / "cleaned.csv").glob("*.csv")
    )
    assert (
        cleaned["ev_type_plug-in hybrid"].sum()
        == (table.dropna().ev_type == "PHEV").sum()
    )


def test_roc_curves_include_only_requested_model(spark, data_dir, tmp_path):
    samples_path = catalog.CELL_SAMPLES.path_in(data_dir)
    run_cli(
        spark,
        "trace-roc-curves",
        "--input",
        samples_path,
        "--output",
        tmp_path,
        "--models",
        "logistic_l1",
    )
    assert set(pd.read_parquet(tmp_path / "roc_curves").model) == {"logistic_l1"}


def test_report_includes_only_requested_sections(spark, data_dir, tmp_path):
    options = (
        "--cities 2 --makes 3 --threshold 0 --box-plots ev_type model_year base_msrp"
    )
    options += " --scatter model_year base_msrp"
    input_path = catalog.REGISTRATIONS.path_in(data_dir)
    run_cli(
        spark,
        "report-registrations",
        "--input",
        input_path,
        "--output",
        tmp_path,
        *options.split(),
    )
    section_counts = (
        pd.read_parquet(tmp_path / "figures").section.value_counts().to_dict()
    )
    assert section_counts == {
        "correlation": 42,
        "city_makes": 6,
        "box_ev_type": 2 * 2 * 7,
    }
    assert (tmp_path / "scatter_points").exists() and not (
        tmp_path / "histograms"
    ).exists()


def test_saved_classifier_scores_unlabelled_samples_from_csv(spark, data_dir, tmp_path):
    samples_path = catalog.CELL_SAMPLES.path_in(data_dir)
    model_path = tmp_path / "model"
    table = pd.read_parquet(samples_path)
    headers = [name.replace("_", " ") for name in FEATURE_NAMES]
    pd.DataFrame(table.features.tolist(), table.sample_id, headers).to_csv(
        tmp_path / "new.csv"
    )
    run_cli(spark, "train-classifier", "--input", samples_path, "--model", model_path)
    run_cli(
        spark,
        "score-samples",
        "--input",
        tmp_path / "new.csv",
        "--model",
        model_path,
        "--output",
        tmp_path,
    )
    scored = pd.read_parquet(tmp_path / "scores").merge(table)
    assert (
        len(scored) == len(table) and (scored.predicted == scored.target).mean() > 0.85
    )
