"""Five-stage pipeline that turns raw documents into packed training sequences. Part of `furrow.llm`.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages except the last
preserve their input columns, regardless of name. Null and empty texts are retained and packed, long texts are not
truncated, duplicate rows are removed by the near-duplicate stage, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from furrow.llm.corpus import read_table
from furrow.llm.decontamination import drop_contaminated
from furrow.llm.jaccard_join import drop_near_duplicates
from furrow.llm.jobs import tokenizer_path, train_corpus_toxicity_model
from furrow.llm.packing import pack_documents
from furrow.llm.secret_scan import redact_secrets
from furrow.llm.toxicity import drop_toxic
from furrow.session import build_session
from furrow.sources.workspace import resolve_output_folder


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords and keys with a placeholder and update `n_chars`. No documents are dropped."""
    return redact_secrets(docs)


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenise the documents and return their chunks, with ids and positions in 1024-token sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secrets", without_secrets),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents. Each stage writes `<out_dir>/<name>`, which the next stage reads.

    Existing output is never overwritten, so use a new directory for each run.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_path = resolve_output_folder(spark, out_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER")
    run(build_session(), *sys.argv[1:])
