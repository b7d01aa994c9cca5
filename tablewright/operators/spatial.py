"""Planar point-in-polygon join, implemented as an equi-join on grid cells.

Each region is indexed in every cell that its bounding box intersects, along with its edges that overlap
that cell's grid row. A point is tested only against the regions in its own cell, using ray casting: it
matches if it lies on an edge or if a ray to its right crosses an odd number of edges. This even-odd
rule handles holes and multipolygons without special cases.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    exists,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tablewright.functions.columns import column, with_columns_once
from tablewright.functions.numbers import parse_number
from tablewright.functions.text import extract_coordinate_tokens
from tablewright.operators.joins import join_lookup
from tablewright.sources.scratch import checkpoint

# Width and height of a typical region, in grid cells.
GRID_COLUMNS_PER_REGION = 2
GRID_ROWS_PER_REGION = 16

_CELL_KEYS = ["cell_row", "cell_column"]


def with_coordinates(df: DataFrame, location_col: str) -> DataFrame:
    """Parse a point string into ``longitude`` and ``latitude``; both are null if either fails to parse."""
    tokens = dict(
        zip(("_x_text", "_y_text"), extract_coordinate_tokens(column(location_col)))
    )
    coordinates = {
        name: parse_number(col(token))
        for name, token in zip(("longitude", "latitude"), tokens)
    }
    parsed_df = with_columns_once(df.withColumns(tokens), coordinates).drop(*tokens)
    has_coordinates = col("longitude").isNotNull() & col("latitude").isNotNull()
    return parsed_df.withColumns(
        {name: when(has_coordinates, col(name)) for name in coordinates}
    )


def _parse_vertex(pair: Column) -> Column:
    """Parse 'x y' into a struct that sorts by y first."""
    coordinates = regexp_extract_all(pair, lit(r"\S++"), 0).cast("array<double>")
    return struct(coordinates[1].alias("y"), coordinates[0].alias("x"))


def _orient_edge(start: Column, end: Column) -> Column:
    """Orient an edge upwards, so that regions sharing it agree on which side of it a point lies."""
    low = least(start, end)
    high = greatest(start, end)
    return struct(
        low.x.alias("low_x"),
        low.y.alias("low_y"),
        high.x.alias("high_x"),
        high.y.alias("high_y"),
    )


def _explode_edges(regions: DataFrame, key: str, boundary_col: str) -> DataFrame:
    """Return one row per edge of each ring. Rings are extracted from the innermost parentheses of the WKT."""
    rings = regexp_extract_all(column(boundary_col), lit(r"\(([^()]++)\)"), 1)
    n_edges = size("vertices") - 1
    edges = zip_with(
        F.slice("vertices", 1, n_edges), F.slice("vertices", 2, n_edges), _orient_edge
    )
    return (
        regions.withColumn("ring", explode(rings))
        .withColumn("vertices", transform(split("ring", ","), _parse_vertex))
        .select(column(key), inline(edges))
    )


@dataclass(frozen=True)
class _Grid:
    cell_width: float
    cell_height: float

    def row(self, y: str) -> Column:
        return floor(column(y) / self.cell_height)

    def column(self, x: str) -> Column:
        return floor(column(x) / self.cell_width)


def _build_grid_index(
    regions: DataFrame, key: str, boundary_col: str
) -> tuple[DataFrame, _Grid]:
    """Build a grid index of the regions. Sizing cells by the root mean square extent bounds the cells per region."""
    edges_df = checkpoint(_explode_edges(regions, key, boundary_col))
    bounding_boxes_df = edges_df.groupBy(column(key)).agg(
        F.min(least("low_x", "high_x")).alias("left"),
        F.max(greatest("low_x", "high_x")).alias("right"),
        (F.max("high_y") - F.min("low_y")).alias("height"),
    )
    extents = (col("right") - col("left"), col("height"))
    rms_width, rms_height = bounding_boxes_df.agg(
        *(sqrt(avg(extent * extent)) for extent in extents)
    ).first()
    grid = _Grid(
        (rms_width or 1.0) / GRID_COLUMNS_PER_REGION,
        (rms_height or 1.0) / GRID_ROWS_PER_REGION,
    )
    index_df = (
        edges_df.withColumn(
            "cell_row", explode(sequence(grid.row("low_y"), grid.row("high_y")))
        )
        .groupBy(column(key), "cell_row")
        .agg(collect_list(struct("low_x", "low_y", "high_x", "high_y")).alias("edges"))
        .join(bounding_boxes_df, key)
        .withColumn(
            "cell_column", explode(sequence(grid.column("left"), grid.column("right")))
        )
    )
    return checkpoint(index_df.select(*_CELL_KEYS, column(key), "edges")), grid


def _is_covered(x: Column, y: Column) -> Column:
    """Check whether a point is inside a region or on its boundary by ray casting against the row's ``edges``."""

    def cross_product(edge: Column) -> Column:
        return (edge.high_x - edge.low_x) * (y - edge.low_y) - (
            edge.high_y - edge.low_y
        ) * (x - edge.low_x)

    def intersects_ray(edge: Column) -> Column:
        return (edge.low_y <= y) & (y < edge.high_y) & (cross_product(edge) > 0)

    def is_on_edge(edge: Column) -> Column:
        within_x = x.between(
            least(edge.low_x, edge.high_x), greatest(edge.low_x, edge.high_x)
        )
        return (
            y.between(edge.low_y, edge.high_y) & within_x & (cross_product(edge) == 0)
        )

    return (size(F.filter("edges", intersects_ray)) % 2 == 1) | exists(
        "edges", is_on_edge
    )


def join_points_to_regions(
    points: DataFrame,
    regions: DataFrame,
    key: str,
    boundary_col: str,
    x: str = "longitude",
    y: str = "latitude",
) -> DataFrame:
    """Return one row per point and region that covers it (boundary included), with that region's ``key``.

    ``boundary_col`` holds a POLYGON or MULTIPOLYGON in well-known text (WKT).
    """
    index_df, grid = _build_grid_index(regions, key, boundary_col)
    point_cells_df = points.withColumns(
        {"cell_row": grid.row(y), "cell_column": grid.column(x)}
    )
    return (
        join_lookup(point_cells_df, index_df, _CELL_KEYS)
        .where(_is_covered(column(x), column(y)))
        .drop(*_CELL_KEYS, "edges")
    )
