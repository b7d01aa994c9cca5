import pytest

from tablewright.sources.tables import Table
from tests.support import make_df, collect_rows

CARS = Table(
    "cars",
    "car_id bigint, car_name string, model_year bigint, price double",
    {"cost_usd": "price"},
)


def test_csv_columns_are_matched_by_header_and_rows_numbered_in_file_order(
    spark, tmp_path
):
    csv_dir = tmp_path / "the cars.csv"
    csv_dir.mkdir()
    header = "Cost (USD),Model Year,Car Name,Unused\n"
    (csv_dir / "a.csv").write_text(header + "1.5,2020,first,x\n")
    (csv_dir / "b c.csv").write_text(header + "NA,2021.0,second,x\n3,,third,x\n")
    cars_df = CARS.read(spark, str(csv_dir))
    assert cars_df.schema.simpleString() == CARS.schema.simpleString()
    assert collect_rows(cars_df) == [
        (1, "first", 2020, 1.5),
        (2, "second", 2021, None),
        (3, "third", None, 3.0),
    ]


def test_type_mismatch_raises(spark, tmp_path):
    (tmp_path / "cars.csv").write_text(
        "car_id,car_name,model_year,price\n1,a,2020,39900d\n"
    )
    with pytest.raises(
        Exception, match="price holds a value that is no double: 39900d"
    ):
        CARS.read(spark, str(tmp_path / "cars.csv")).collect()


def test_parquet_is_upcast_to_schema_and_requires_all_columns(spark, tmp_path):
    source_df = make_df(
        spark,
        [(9, 1, "a", 2020)],
        "price int, car_id int, car_name string, model_year int",
    )
    source_df.write.parquet(str(tmp_path / "full"))
    source_df.drop("price").write.parquet(str(tmp_path / "short"))
    assert collect_rows(CARS.read(spark, str(tmp_path / "full"))) == [
        (1, "a", 2020, 9.0)
    ]
    with pytest.raises(ValueError, match="price"):
        CARS.read(spark, str(tmp_path / "short"))
