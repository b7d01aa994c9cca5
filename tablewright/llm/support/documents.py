"""Helpers for preparing input documents and joining per-document results back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    length,
    lower,
    octet_length,
    struct,
    translate,
    when,
)

from tablewright.functions.columns import column, require_columns
from tablewright.operators.joins import can_broadcast

# Tables with fewer documents are often a single row group, so one task would have to read and process all of it.
FEW_DOCUMENTS = 20_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def deduplicate_documents(docs: DataFrame, *other_columns: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``other_columns``, with one row per document.

    Rows with a null ``doc_id`` are dropped. Among rows that share a ``doc_id``, the one with the lexicographically
    greatest text is kept. All other columns are dropped to avoid name collisions.
    """
    value_columns = ["text", *other_columns]
    require_columns(docs, ["doc_id", *value_columns])
    df = docs.select(
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
        *map(column, other_columns),
    )
    df = df.where(col("doc_id").isNotNull())
    n_rows, n_documents = df.agg(count("*"), count_distinct("doc_id")).first()
    if n_rows > n_documents:
        df = (
            df.groupBy("doc_id")
            .agg(F.max(struct(*map(column, value_columns))).alias("row"))
            .select("doc_id", "row.*")
        )
    if n_documents < FEW_DOCUMENTS:
        df = df.repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id")
    return df


def join_on_doc_id(
    docs: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table with one row per ``doc_id``, broadcasting it when small enough to avoid shuffling the texts."""
    return docs.join(
        broadcast(lookup_df) if can_broadcast(lookup_df) else lookup_df, "doc_id", how
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is only equivalent for pure ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(translate(text, _UPPER, _LOWER))
