"""Batch and streaming readers for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from furrow.region import MAX_REGIONS, Region
from furrow.settings import MAX_CLOUD_PCT
from furrow.sources.files import is_file
from furrow.sources.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Archive:
    """Input tables stored as `<folder>/<table>.parquet`, each a Parquet file or a folder of Parquet files.

    Surface scenes are considered clear if their cloud cover is below `max_cloud_pct`.
    """

    spark: SparkSession
    folder: str
    max_cloud_pct: float = MAX_CLOUD_PCT

    def table(self, name: str) -> DataFrame:
        """Read a table as stored, without deduplication."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a streaming file source."""
        path = self.path(name)
        if is_file(self.spark, path):
            # The file source accepts folders and glob patterns, but not single files.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def regions(self) -> list[Region]:
        """Collect the study regions to the driver, since they are configuration rather than data."""
        rows = self.table("study_regions").take(MAX_REGIONS + 1)
        if len(rows) > MAX_REGIONS:
            raise ValueError(f"study_regions may hold at most {MAX_REGIONS} regions")
        return [Region(*row) for row in rows]

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"
