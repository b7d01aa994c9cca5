"""Skew-aware joins that broadcast a lookup measured to be small enough, and otherwise salt hot keys."""

from bisect import bisect
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from tablewright.functions.columns import column
from tablewright.session import run_concurrently
from tablewright.sources.scratch import checkpoint

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 1_000_000
SAMPLES_PER_SALT = 100
MAX_HOT_KEYS = 100_000

_SALT = "_salt"
_N_SALTS = "_n_salts"
_KEY_HASH = "_key_hash"


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the size in bytes of a string or binary value, or of an array of numbers or numeric structs."""
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        element_bytes = 8 * (
            len(element_type) + 2 if isinstance(element_type, StructType) else 1
        )
        return array_size(column(field.name)).cast("bigint") * element_bytes
    return octet_length(column(field.name))


def _estimate_total_bytes(df: DataFrame) -> Column:
    fields = df.schema.fields
    var_length_fields = [
        field
        for field in fields
        if isinstance(field.dataType, (StringType, BinaryType, ArrayType))
    ]
    return sum(
        (
            zeroifnull(F.sum(_estimate_field_bytes(field)))
            for field in var_length_fields
        ),
        count("*") * 8 * (len(fields) + 1),
    )


def can_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    return df.agg(_estimate_total_bytes(df)).first()[0] <= BROADCAST_BYTES


@dataclass(frozen=True)
class _SaltCounts:
    """The number of salts per join key: listed in ``hot_keys`` for hot keys, otherwise ``n_for_other_keys``."""

    on: Sequence[str]
    hot_keys: DataFrame
    n_for_other_keys: int

    @classmethod
    def counted(cls, rows: DataFrame, on: Sequence[str], rows_per_salt: float) -> Self:
        """Derive salt counts from key frequencies, broadcasting only the top ``MAX_HOT_KEYS`` key hashes."""
        hot_keys = checkpoint(
            rows.groupBy(xxhash64(*map(column, on)).alias(_KEY_HASH))
            .agg(ceil(count("*") / rows_per_salt).alias(_N_SALTS))
            .where(col(_N_SALTS) > 1)
            .orderBy(desc(_N_SALTS))
            .limit(MAX_HOT_KEYS)
        )
        n_hot_keys, min_salts = hot_keys.agg(count("*"), F.min(_N_SALTS)).first()
        # If the limit was reached, an omitted key may be as frequent as the least frequent listed key.
        return cls(
            on, broadcast(hot_keys), min_salts if n_hot_keys == MAX_HOT_KEYS else 1
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of the salts for its join key."""
        # Unlike a random number, a hash is stable across task retries. The partition ID spreads out duplicate rows.
        row_hash = xxhash64(*map(column, rows.columns), spark_partition_id())
        return self._with_salt(
            rows, when(col(_N_SALTS) > 1, pmod(row_hash, _N_SALTS)).otherwise(0)
        )

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt of its join key."""
        return self._with_salt(lookup, explode(sequence(lit(0), col(_N_SALTS) - 1)))

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn(_KEY_HASH, xxhash64(*map(column, self.on)))
            .join(self.hot_keys, _KEY_HASH, "left")
            .withColumn(_N_SALTS, coalesce(_N_SALTS, lit(self.n_for_other_keys)))
            .select(*map(column, df.columns), salt.alias(_SALT))
        )


@dataclass(frozen=True)
class LookupJoin:
    """A strategy for joining potentially skewed rows to a lookup table with few rows per key.

    Small lookups use a broadcast join. Larger ones use a sort-merge join with the hot keys salted.
    """

    on: Sequence[str]
    salts: _SaltCounts | None

    @classmethod
    def chosen_for(cls, rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> Self:
        """Choose a strategy from the lookup size and key skew. It is reusable for similar keys and no larger a lookup."""
        return cls(on, None) if can_broadcast(lookup) else cls.salted_for(rows, on)

    @classmethod
    def salted_for(cls, rows: DataFrame, on: Sequence[str]) -> Self:
        """Create a salted join strategy, detecting hot keys from a sample of ``rows``."""
        fraction = min(1.0, SAMPLES_PER_SALT / ROWS_PER_SALT)
        return cls(
            on,
            _SaltCounts.counted(
                rows.sample(fraction, seed=0), on, ROWS_PER_SALT * fraction
            ),
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run an 'inner' or 'left' join."""
        if self.salts is None:
            return rows.join(broadcast(lookup), list(self.on), how)
        salted_rows = self.salts.deal(rows)
        salted_lookup = self.salts.repeat(lookup)
        return salted_rows.join(
            salted_lookup.hint("merge"), [*self.on, _SALT], how
        ).drop(_SALT)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Choose a ``LookupJoin`` and run it. The lookup is read twice, so checkpoint it first if it is expensive."""
    return LookupJoin.chosen_for(rows, lookup, on).join(rows, lookup, how)


def left_join_lookups(
    rows: DataFrame, lookups: DataFrame, output_columns: Mapping[str, str]
) -> DataFrame:
    """Left-join a lookup for each of several columns; ``output_columns`` maps each one to its result column.

    ``lookups`` has three columns: the source column name, the join key and the result. All lookups are sized in one
    pass. The smallest share a single broadcast; the rest use shuffle joins, run first while the rows are still narrow.
    """
    lookups = lookups.toDF("_column", "_key", "_result")
    sizes = dict.fromkeys(output_columns, 0) | dict(
        lookups.groupBy("_column").agg(_estimate_total_bytes(lookups)).collect()
    )
    columns_by_size = sorted(output_columns, key=sizes.get)
    n_broadcast = bisect(
        list(accumulate(map(sizes.get, columns_by_size))), BROADCAST_BYTES
    )
    broadcast_columns = columns_by_size[:n_broadcast]
    shuffle_columns = columns_by_size[n_broadcast:]
    join_builders = {
        name: partial(LookupJoin.salted_for, rows, [name]) for name in shuffle_columns
    }
    for name, salted_join in run_concurrently(rows.sparkSession, join_builders).items():
        lookup_df = (
            lookups.where(col("_column") == name)
            .select("_key", "_result")
            .toDF(name, output_columns[name])
        )
        rows = salted_join.join(rows, lookup_df, "left")
    broadcast_df = lookups.where(col("_column").isin(broadcast_columns)).select(
        struct("_column", "_key").alias("_entry"), "_result"
    )
    for name in broadcast_columns:
        join_key = struct(lit(name).alias("_column"), column(name).alias("_key"))
        rows = rows.join(broadcast(broadcast_df), join_key == col("_entry"), "left")
        rows = rows.drop("_entry").withColumnRenamed("_result", output_columns[name])
    return rows


def cogroup_in_shards(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    rows_per_shard: int,
    n_partitions: int,
) -> PandasCogroupedOps:
    """Split each key's ``rows`` into shards of about ``rows_per_shard``, each cogrouped with all its ``lookup`` rows."""
    keys = [*on, _SALT]
    salts = _SaltCounts.counted(rows, on, rows_per_shard)
    salted_dfs = salts.deal(rows), salts.repeat(lookup)
    sharded_rows, sharded_lookup = (
        df.repartition(n_partitions, *keys).groupBy(*keys) for df in salted_dfs
    )
    return sharded_rows.cogroup(sharded_lookup)
