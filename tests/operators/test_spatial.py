"""The malformed locations here are made up for the tests."""

import pytest

from tablewright.operators import joins
from tablewright.operators.spatial import join_points_to_regions, with_coordinates
from tests import brute_force
from tests.support import make_df, collect_rows

REGIONS = {
    "with a lake": "POLYGON ((0 0, 6 0, 6 6, 0 6, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2))",
    "neighbour": "POLYGON((6 0,9 3,6 6,7 3,6 0))",
    "islands": "MULTIPOLYGON (((-3 -3, -1 -3, -2 -1, -3 -3)), ((2.5 2.5, 3.5 2.5, 3.5 2.5, 3 3.5, 2.5 2.5)))",
}


def test_coordinates_are_both_parsed_or_both_null(spark):
    parseable = {
        "POINT (-122.3 47.6)": (-122.3, 47.6),
        " point\t((1  2) 3)": (1.0, 2.0),
        "x 1e1 .5": (10.0, 0.5),
    }
    unparseable = [
        "POINT(1 2)",
        "POINT EMPTY",
        "POINT (1 nan)",
        "POINT (1,2 3)",
        "POINT ( 1 2)",
        "POINT (1 2)x",
        "",
        None,
    ]
    cases = parseable | dict.fromkeys(unparseable, (None, None))
    parsed_df = with_coordinates(
        make_df(spark, [(text,) for text in cases], "text string"), "text"
    )
    assert {row.text: row[1:] for row in parsed_df.collect()} == cases


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_spatial_join_includes_boundaries_and_excludes_holes(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    points = [(x / 2, y / 2) for x in range(-8, 21) for y in range(-8, 15)] + [
        (1e300, -1e300)
    ]
    joined_df = join_points_to_regions(
        make_df(spark, [*points, (None, None)], "longitude double, latitude double"),
        make_df(spark, REGIONS.items(), "name string, shape string"),
        "name",
        "shape",
    )
    assert collect_rows(joined_df, "longitude", "latitude", "name") == sorted(
        (*point, name)
        for name, wkt in REGIONS.items()
        for point in points
        if brute_force.covers_point(brute_force.parse_wkt_rings(wkt), *point)
    )
