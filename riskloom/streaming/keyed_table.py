"""Idempotent Parquet upserts: a replayed micro-batch is never applied twice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources import files


class KeyedTable:
    """A merge-on-read table that stores each batch's changed rows and returns the latest row per key.

    Each batch writes its changed rows to a new part directory, then a small commit file listing the
    active parts. The batch is not committed until that file exists. A compacted part is retained for
    ``merged_at_once`` batches so that in-flight readers can finish, then deleted by the instance
    that wrote it. The few parts still active when a process exits are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        merged_at_once: int = 8,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.merged_at_once = max(2, merged_at_once)
        self._last_needed: dict[files.ScratchFolder, int] = {}

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.folder}/commits/{batch_id:012d}.json"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return files.exists(self.spark, self._commit_path(batch_id))

    def read(self) -> DataFrame | None:
        """Return the latest snapshot, or None if no batch has been committed."""
        commits = files.list_names(self.spark, f"{self.folder}/commits")
        return self.after(int(commits[-1].removesuffix(".json"))) if commits else None

    def after(self, batch_id: int, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the snapshot as of ``batch_id``, optionally filtered to the keys in ``keys_df``."""
        commit = files.read_json(self.spark, self._commit_path(batch_id))
        return self._latest(
            commit["parts"], StructType.fromJson(commit["schema"]), keys_df
        ).drop("batch_no")

    def _latest(
        self, parts: list[str], schema: StructType, keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )
        if keys_df is not None:
            df = df.join(keys_df, self.key, "left_semi")
        if len(parts) == 1:
            return df
        # Each key has at most one row per part, so the window partitions are small.
        is_latest = F.expr(
            f"batch_no = max(batch_no) OVER (PARTITION BY {', '.join(self.key)})"
        )
        return (
            df.withColumn("is_newest", is_latest).filter("is_newest").drop("is_newest")
        )

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert or replace rows by key. Batch IDs start at 0; replaying a committed batch is a no-op."""
        if self.has(batch_id):
            return
        parts = (
            files.read_json(self.spark, self._commit_path(batch_id - 1))["parts"]
            if batch_id
            else []
        )
        df = df.withColumn("batch_no", F.lit(batch_id).cast("long"))
        parts.append(self._write(df, batch_id))
        # Tiered compaction keeps both the part count and write amplification low.
        tier_count = batch_id + 1
        while tier_count % self.merged_at_once == 0:
            to_compact = slice(-self.merged_at_once, None)
            parts[to_compact] = [
                self._write(self._latest(parts[to_compact], df.schema), batch_id)
            ]
            tier_count //= self.merged_at_once
        files.write_json(
            self.spark,
            self._commit_path(batch_id),
            {"parts": parts, "schema": df.schema.jsonValue()},
        )
        for part, last_active_batch_id in list(self._last_needed.items()):
            if f"data/{part.name}" in parts:
                self._last_needed[part] = batch_id
            elif batch_id - last_active_batch_id > self.merged_at_once:
                part.remove()
                del self._last_needed[part]

    def add(self, batch_id: int, deltas_df: DataFrame) -> None:
        """Add every non-key column of ``deltas_df`` to the stored totals. ``deltas_df`` is evaluated twice."""
        if self.has(batch_id):
            return
        sum_exprs = [
            F.sum(c.name).cast(c.dataType).alias(c.name)
            for c in deltas_df.schema
            if c.name not in self.key
        ]
        if batch_id:
            deltas_df = deltas_df.unionByName(
                self.after(batch_id - 1, deltas_df.select(*self.key))
            )
        self.upsert(batch_id, deltas_df.groupBy(*self.key).agg(*sum_exprs))

    def _write(self, df: DataFrame, batch_id: int) -> str:
        part = files.ScratchFolder(
            self.spark, f"{self.folder}/data", f"{batch_id:012d}"
        )
        df.write.parquet(part.path)
        self._last_needed[part] = batch_id
        return f"data/{part.name}"
