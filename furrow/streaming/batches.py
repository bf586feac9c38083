"""Exactly-once micro-batch processing for streaming jobs.

These jobs accept arbitrarily late data, so a watermark cannot bound their state. Instead of using streaming state,
they store processed rows in partitioned tables, and each batch reads only the partitions it needs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from furrow.operators.prefilters import prefilter
from furrow.sources.tables import Table, build_partition_filter
from furrow.sources.workspace import scratch_scope, stage

FILES_PER_BATCH = 10_000


def process_available(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> None:
    """Run `process_batch` on all data that has arrived since the last run, blocking until it finishes.

    An interrupted batch is replayed with the same rows and batch ID, so `process_batch` must be idempotent.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup).option(
        "checkpointLocation", checkpoint_path
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


class DeduplicatedTable:
    """A table that deduplicates rows by key across batches, no matter how late a duplicate arrives.

    Each batch writes its own directory and overwrites it on replay. The key must start with its coarsest column, such
    as the scene ID, and must determine `partition_col`. A small sidecar index records the values of those two columns
    in each batch, so a batch containing only new scenes reads no existing rows. The table is tied to its stream's
    checkpoint: keep or delete them together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_col: str,
    ) -> None:
        self._key = list(key)
        self._partition = partition_col
        self._group = [key[0], partition_col]
        group_schema = StructType(
            [StructType.fromDDL(schema)[name] for name in self._group]
        ).toDDL()
        self._table = Table(
            spark, path, f"{schema}, batch_id bigint", ["batch_id", partition_col]
        )
        self._index = Table(
            spark, f"{path}.index", f"{group_schema}, batch_id bigint", ["batch_id"]
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the rows whose keys were not seen in an earlier batch. `batch_df` must already be deduplicated."""
        new_df = batch_df.select(*self._table.columns[:-1])
        if batch_id > 0:
            new_df = stage(new_df)
            groups_df = stage(new_df.select(*self._group).distinct())
            existing_df = prefilter(
                self.stored_before(batch_id, groups_df), groups_df, self._group
            )
            new_df = new_df.join(existing_df.hint("merge"), self._key, "anti")
        self._table.replace_partition(str(batch_id), new_df)
        self._index.replace_partition(
            str(batch_id), self.added_by(batch_id).select(*self._group).distinct()
        )

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self._table.read().drop("batch_id")

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return self._table.partition(str(batch_id)).read()

    def changed_by(
        self, batch_id: int, filter_groups: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Return all rows of every group the latest batch added to. Unchanged groups may also be included.

        A group must not span partitions. `filter_groups(df, added_df)` drops entire groups that have no new rows.
        """
        added_df = self.added_by(batch_id)
        if batch_id == 0:
            return added_df
        partitions_df = (
            self._index.partition(str(batch_id)).read().select(self._partition)
        )
        return filter_groups(
            self.stored_before(batch_id, partitions_df), added_df
        ).unionByName(added_df)

    def stored_before(self, batch_id: int, groups_df: DataFrame) -> DataFrame:
        """Read the partitions in `groups_df`, scanning only earlier batches that contain one of the groups."""
        matching_index_df = (
            self._index.read()
            .filter(col("batch_id") < batch_id)
            .join(groups_df, groups_df.columns, "semi")
        )
        batch_ids = [
            str(row.batch_id)
            for row in matching_index_df.select("batch_id").distinct().collect()
        ]
        return (
            self._table.read_partitions(batch_ids)
            .filter(build_partition_filter(groups_df, [self._partition]))
            .drop("batch_id")
        )
