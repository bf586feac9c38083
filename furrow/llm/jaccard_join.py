"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of the shingles, the prefixes of two similar sets share at least one shingle. A candidate
pair must therefore pass the prefix filter under each of several orderings before its overlap is computed
(Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).

The first ordering sorts shingles by ascending frequency. Its prefixes provide the join keys, and a text whose prefix
contains only shingles unique to it is pruned early. The remaining orderings are pseudo-random.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    struct,
)

from furrow.llm.batches import apply_text_udf
from furrow.llm.corpus import DOCUMENT_KEY, document_key, rank_to_doc_id, to_keyed_rows
from furrow.llm.linking import find_spanning_edges, find_all_edges
from furrow.llm.near_duplicates import (
    SimilarityConfig,
    build_candidate_sets,
    deduplicate_texts,
    text_id,
    with_duplicate_groups,
)
from furrow.llm.verification import JaccardVerifier
from furrow.llm.words import TokenizedTexts, mix64
from furrow.operators.sizes import with_join_hint
from furrow.operators.skew import lookup_join_with_counts
from furrow.sources.workspace import stage, staged_result

NUM_ORDERINGS = 3
DEFAULT_SIMILARITY = SimilarityConfig()


@staged_result
def jaccard_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    orders: int = NUM_ORDERINGS,
) -> DataFrame:
    """Group documents (`doc_id`, `text`) into the connected components of their similarity graph.

    Returns one row per input row, with `doc_id`, `n_shingles`, and
    - `component_id`, the smallest id in the group;
    - `representative_id`, the smallest id among documents with identical text;
    - `is_first`, true for one document per group, which has the smallest id;
    - the `DOCUMENT_KEY` columns.

    A null, empty or blank text has no shingles and forms a singleton group. Texts are never truncated. Duplicate rows
    get identical results; rows with the same id but different text are separate documents. Null ids sort last, so
    `component_id` is null only if the group has no other id. Extra columns are ignored. Empty input returns no rows.
    """
    index, texts, sets = _build_index(docs, similarity)
    return with_duplicate_groups(
        index,
        texts,
        sets,
        find_spanning_edges(sets, _build_verifier(similarity, orders)),
    ).select(
        rank_to_doc_id(col("place.doc_rank")).alias("doc_id"),
        col("n_keys").alias("n_shingles"),
        rank_to_doc_id(col("first.doc_rank")).alias("component_id"),
        rank_to_doc_id(col("first_copy.doc_rank")).alias("representative_id"),
        expr("place = first AS is_first"),
        "place.*",
    )


@staged_result
def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    orders: int = NUM_ORDERINGS,
) -> DataFrame:
    """Return all similar pairs of distinct texts, each identified by its `representative_id`, with `id_a` <= `id_b`.

    Exact duplicates are not expanded; see `jaccard_groups` for the document-to-representative mapping and edge cases.
    A group of n near-duplicates yields up to n²/2 pairs, so prefer `jaccard_groups` when groups are sufficient.
    """
    _, _, sets = _build_index(docs, similarity)
    pairs = find_all_edges(sets, _build_verifier(similarity, orders))
    for side in ("a", "b"):
        pairs = pairs.join(
            sets.selectExpr(f"node AS {side}", f"place.doc_rank AS rank_{side}"), side
        )
    min_rank = least("rank_a", "rank_b")
    max_rank = greatest("rank_a", "rank_b")
    return pairs.select(
        rank_to_doc_id(min_rank).alias("id_a"), rank_to_doc_id(max_rank).alias("id_b")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_groups` group, preserving all columns."""
    duplicate_keys = (
        jaccard_groups(docs, similarity).filter("NOT is_first").select(*DOCUMENT_KEY)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY)
    )
    distinct_docs = (
        to_keyed_rows(docs).withColumn("repeat", row_number).filter("repeat = 1")
    )
    return distinct_docs.join(
        with_join_hint(duplicate_keys), DOCUMENT_KEY, "anti"
    ).select("row.*")


def _build_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document index, the distinct texts, and the shingle sets of texts that may have a match."""

    def compute_shingle_sets(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return TokenizedTexts.of(batch).shingle_sets(similarity.shingle_words)

    keyed_docs = docs.select(struct(*document_key()).alias("place"), "text")
    n_shingles = apply_text_udf(
        lambda batch: pa.array(np.diff(compute_shingle_sets(batch)[1])),
        "text",
        "bigint",
    )
    index = stage(keyed_docs.select("place", *text_id(), n_shingles.alias("n_keys")))
    texts = deduplicate_texts(index.filter("n_keys > 0"))
    sets = stage(
        build_candidate_sets(
            keyed_docs,
            texts,
            similarity,
            compute_shingle_sets,
            similarity.min_overlap("n_keys"),
        )
    )
    return (
        index,
        texts,
        stage(sets.join(_build_rarest_first_prefixes(sets, similarity), "node")),
    )


def _build_rarest_first_prefixes(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the rarest-first prefix of each `node` as `keys`, excluding shingles that occur in only one set."""
    shingles = sets.select("node", "size", explode("shingles").alias("shingle"))
    frequencies = (
        shingles.groupBy("shingle").agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )
    # The prefix excludes the `min_overlap` - 1 most frequent shingles.
    frequency_window = Window.partitionBy("node").orderBy(desc("n_rows"), "shingle")
    return (
        lookup_join_with_counts(shingles, frequencies, ["shingle"])
        .withColumn("position", F.row_number().over(frequency_window))
        .filter(col("position") >= similarity.min_overlap("size"))
        .groupBy("node")
        .agg(collect_list("shingle").alias("keys"))
    )


def _build_verifier(similarity: SimilarityConfig, orders: int) -> JaccardVerifier:
    threshold = similarity.exact_threshold
    return JaccardVerifier(
        threshold,
        [partial(_random_prefix, threshold, seed) for seed in range(1, orders)],
    )


def _random_prefix(threshold: Fraction, seed: int, shingles: np.ndarray) -> np.ndarray:
    last_index = len(shingles) - math.ceil(threshold * len(shingles))
    return np.partition(mix64(shingles, seed), last_index)[: last_index + 1]
