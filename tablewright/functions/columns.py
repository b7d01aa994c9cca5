"""Select columns by name or type and reshape them. Names may contain spaces, dots and backticks."""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType


def quoted(name: str) -> str:
    """Return ``name`` as an escaped, backtick-quoted Spark identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def as_double(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return expr(f"nanvl(double({quoted(name)}), NULL)")


def double_literal(value: float | None) -> Column:
    """Return a literal of type double, even when ``value`` is None."""
    return lit(value).cast("double")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any named column is missing from ``df``."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(f"Unknown columns {missing}; the table has {available}")


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append the zero-based index to each name that is empty or duplicated, ignoring case as Spark does."""
    counts = Counter(name.lower() for name in names)
    return [
        name if name and counts[name.lower()] == 1 else f"{name}_{index}"
        for index, name in enumerate(names)
    ]


def _columns_of_type(
    df: DataFrame, types: tuple[type[DataType], ...], exclude: Collection[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return _columns_of_type(df, (NumericType,), exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return _columns_of_type(df, (StringType,), exclude)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in float and double columns; Spark would otherwise sort, count and sum NaN as a number."""
    float_columns = _columns_of_type(df, (DoubleType, FloatType), ())
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_columns}
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns, evaluating each expensive expression exactly once per row.

    Catalyst inlines a projected expression into every downstream filter. A generator blocks that pushdown.
    """
    return df.select("*", stack_rows([columns]))


def stack_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that explodes each input row into one row per name-to-value mapping."""
    structs = [
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))
