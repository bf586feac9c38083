"""Parquet output tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.types import StructType

from furrow.functions.literals import literal_table
from furrow.operators.sizes import with_join_hint
from furrow.sources.files import (
    exists,
    to_safe_path_segment,
    read_text_file,
    write_text_file,
)
from furrow.sources.workspace import stage

MAX_LISTED_PARTITIONS = 10_000
_PUBLISHING = "publishing"
_IDLE = "idle"


@dataclass(frozen=True)
class Table:
    """A plain partitioned Parquet table with an explicit schema. Assumes one writer per partition at a time."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not self.exists():
            return literal_table(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.columns)
        )

    def read_partitions(self, values: Sequence[str]) -> DataFrame:
        """Read the rows whose first partition column is in `values`, without listing other partition folders."""
        if not values:
            return literal_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *(self.partition(value).path for value in values)
        ).selectExpr(*self.columns)

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.recover()
        self._write(df, "static")

    def partition(self, value: str) -> Self:
        """Return the partition for `value` of the first partition column as a `Table` without that column."""
        column, *subpartition_cols = self.partition_by
        schema = StructType(
            [field for field in StructType.fromDDL(self.schema) if field.name != column]
        ).toDDL()
        return replace(
            self,
            path=f"{self.path}/{column}={to_safe_path_segment(value)}",
            schema=schema,
            partition_by=subpartition_cols,
        )

    def replace_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite the partition for `value` of the first partition column with `df`, leaving others unchanged."""
        self.partition(value).replace(df.drop(self.partition_by[0]))

    def upsert(self, updates_df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert `updates_df`, replacing existing rows with the same key. Only affected partitions are rewritten.

        The key must determine the partition. The merged partitions are first written to a staging folder next to the
        table. If the job is interrupted while publishing them, `recover` completes the overwrite from that folder, so
        no data is lost.
        """
        self.recover()
        if not self.exists():
            self.replace(updates_df)
            return
        updates_df = stage(updates_df)
        existing_df = self.read().filter(
            build_partition_filter(updates_df, self.partition_by)
        )
        unchanged_df = existing_df.join(
            with_join_hint(updates_df.select(*key_cols)), list(key_cols), "left_anti"
        )
        self._pending.replace(unchanged_df.unionByName(updates_df))
        write_text_file(self.spark, self._state_path, _PUBLISHING)
        self._swap_in_pending()

    def recover(self) -> None:
        """Finish publishing the staged partitions of an interrupted upsert, if any."""
        if read_text_file(self.spark, self._state_path) == _PUBLISHING:
            self._swap_in_pending()

    def _swap_in_pending(self) -> None:
        self._write(self._pending.read(), "dynamic")
        write_text_file(self.spark, self._state_path, _IDLE)

    @property
    def _pending(self) -> Self:
        return replace(self, path=f"{self.path}.upsert/rows", partition_by=())

    @property
    def _state_path(self) -> str:
        return f"{self.path}.upsert/state"

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalance to write one file per small partition and split large partitions across tasks.
        rebalanced_df = (
            df.hint("rebalance", *self.partition_by) if self.partition_by else df
        )
        writer = rebalanced_df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)


def store(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the table at `path` with `df`, without a shuffle, and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def build_partition_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a partition pruning filter that matches only the partitions present in `df`.

    If `df` spans more than `MAX_LISTED_PARTITIONS` partitions, the filter matches all partitions.
    """
    partition_key = concat_ws("/", *partition_by)
    affected_partitions = (
        df.select(partition_key).distinct().take(MAX_LISTED_PARTITIONS + 1)
    )
    if len(affected_partitions) > MAX_LISTED_PARTITIONS:
        return lit(True)
    return partition_key.isin([row[0] for row in affected_partitions])
