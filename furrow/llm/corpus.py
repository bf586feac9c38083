"""Table schemas, reader and document keys for a text corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Rows with the same `doc_id` and `text` are treated as one document and share this composite key.
DOCUMENT_KEY = ["doc_rank", "text_hash"]
_NULL_ID_RANK = 2**63 - 1
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a Parquet file or a directory of Parquet files.

    Also sets a low Arrow batch size limit unless the session already has one, because texts are large and each batch
    is held in memory by both Spark and Python.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns. They are never null and sort documents by id, with null ids last."""
    rank = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_RANK))
    return [rank.alias("doc_rank"), xxhash64("text").alias("text_hash")]


def rank_to_doc_id(doc_rank: Column) -> Column:
    """Convert a `doc_rank` back to its `doc_id`."""
    return nullif(doc_rank, lit(_NULL_ID_RANK))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the `DOCUMENT_KEY` columns, with all input columns nested in a `row` struct to avoid name collisions."""
    return docs.select(*document_key(), struct("*").alias("row"))


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace the `text` column and update `n_chars` if that column exists."""
    updated_df = docs.withColumn("text", new_text)
    if "n_chars" not in docs.columns:
        return updated_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return updated_df.withColumn("n_chars", coalesce(length, "n_chars"))
