"""Batch jobs that run each text operator over the full tables in a corpus directory."""

import os
import zlib
from collections.abc import Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from furrow.llm.batches import from_list_array
from furrow.llm.corpus import read_table
from furrow.llm.decontamination import find_contamination
from furrow.llm.jaccard_join import jaccard_groups
from furrow.llm.main_text import extract_main_text
from furrow.llm.packing import pack_documents
from furrow.llm.repeated_passages import remove_repeated_passages
from furrow.llm.secret_scan import SECRET_PATTERNS, find_secrets
from furrow.llm.top_products import top_inner_products
from furrow.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity_model
from furrow.llm.toxicity_model import ToxicityModel
from furrow.llm.url_filter import classify_urls, generate_seed_labels

TOKENIZER_FILE = "byte_bpe_50k.json"
# Each rule matches a host, including its subdomains, and a path prefix.
URL_RULES = MappingProxyType(
    {
        "net/": "block",
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
    }
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that are exact or near duplicates of a passage in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash of the fixed-pattern matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and markup."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def top_products(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_step: int = 20,
    scale: int = 64,
) -> DataFrame:
    """For each vector whose id is a multiple of `query_step`, find the top `k` other vectors by inner product.

    Components are first quantized (multiplied by `scale` and floored) so that the inner products are exact integers.
    """
    quantize_expr = f"transform(embedding, x -> IF(abs(x * {scale}) < 1e18, floor(x * {scale}), NULL)) AS vector"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantize_expr
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_step == 0), vectors, k
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each chunk with a checksum of its token ids."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        token_ids, offsets = from_list_array(id_lists)
        return pa.array(
            map(zlib.crc32, np.split(token_ids.astype("<u4"), offsets[1:])[:-1]),
            pa.int64(),
        )

    packed = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path(tokenizer_dir)
    )
    checksum = arrow_udf(compute_checksums, "bigint")("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark item's 10-gram, and hash the matching item ids."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        expr("n_hit > 0 AS contaminated"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    groups = jaccard_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "representative_id")


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to its path template."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, generate_seed_labels(pages), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate toxic spans, using a model trained without the held-out labels."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"),
        train_corpus_toxicity_model(spark, data_dir),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the held-out split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def is_held_out() -> Column:
    """Return whether a document is in the 20% split held out for evaluation. A null id is never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"name the folder that holds {TOKENIZER_FILE}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(directory, TOKENIZER_FILE)
