"""Join a large table to a lookup table whose size is not known in advance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from riskloom.functions.sql import quote_identifier
from riskloom.sources.workspace import materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.riskloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Sampling only selects the keys to salt; it does not affect the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 200


def _estimated_size_expr(value_expr: str, data_type: DataType, depth: int = 0) -> str:
    """Return a SQL expression that estimates a value's size in bytes in a broadcast table."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimated_size_expr(
                f"{value_expr}.{quote_identifier(f.name)}", f.dataType, depth
            )
            for f in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size = _estimated_size_expr(
            f"item{depth}", data_type.elementType, depth + 1
        )
        return f"coalesce(aggregate({value_expr}, 24L, (so_far, item{depth}) -> so_far + {element_size}), 8L)"
    if isinstance(data_type, MapType):
        element_types = {
            "map_keys": data_type.keyType,
            "map_values": data_type.valueType,
        }
        return " + ".join(
            _estimated_size_expr(f"{func}({value_expr})", ArrayType(dtype), depth)
            for func, dtype in element_types.items()
        )
    return "8L"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with at most one row per join key and an estimated size in bytes."""

    rows: DataFrame
    is_small: bool
    measured: dict

    @classmethod
    def of(cls, df: DataFrame, *metric_exprs: str) -> "Lookup":
        """Materialize a DataFrame, computing its estimated size and ``metric_exprs`` in the same pass."""
        row_bytes = " + ".join(
            [
                "16L",
                *(
                    _estimated_size_expr(quote_identifier(c.name), c.dataType)
                    for c in df.schema
                ),
            ]
        )
        lookup_df, metrics = materialize_with_metrics(
            df, f"coalesce(sum({row_bytes}), 0) AS bytes", *metric_exprs
        )
        broadcast_threshold = df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return cls(lookup_df, metrics["bytes"] <= int(broadcast_threshold), metrics)

    @property
    def hinted(self) -> DataFrame:
        """The lookup table with a broadcast hint if it is small, or a sort-merge join hint otherwise."""
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def joined_to(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: str = "left",
        sampled: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup table to a DataFrame whose join keys may be skewed.

        If a shuffle is needed, hot keys are salted: their lookup rows are replicated for every salt
        value, and their rows in ``df`` are salted by partition ID. ``sampled`` is an optional DataFrame
        with the same keys that is cheaper to scan when detecting hot keys.
        """
        if self.is_small:
            return df.join(self.hinted, list(join_keys), how)
        # Keys of different types hash differently, so cast both sides to their common type first.
        key_schema = df.select(*join_keys).union(self.rows.select(*join_keys)).schema
        key_hash = F.xxhash64(
            *(F.col(key.name).cast(key.dataType) for key in key_schema)
        )
        sample_df = (
            (df if sampled is None else sampled)
            .select(key_hash.alias("key"))
            .sample(HOT_KEY_SAMPLE_FRACTION, seed=1)
        )
        is_hot_key = key_hash.isin(
            [
                row.key
                for row in sample_df.groupBy("key")
                .count()
                .sort(F.desc("count"))
                .take(MAX_HOT_KEYS)
            ]
        )
        num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left_df = df.withColumn(
            "salt", F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
        )
        right_df = self.hinted.withColumn(
            "salt",
            F.explode(
                F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
            ),
        )
        return left_df.join(right_df, [*join_keys, "salt"], how).drop("salt")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key."""
    return Lookup.of(lookup_df).joined_to(df, join_keys, how)
