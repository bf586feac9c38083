"""Shared steps for document-level and paragraph-level near-duplicate detection.

Both operate on units: rows with a `text` and a `place`, which serves as their identifier and sort key.
"""

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftleft,
    size,
    try_divide,
    xxhash64,
)

from furrow.llm.batches import apply_text_udf, to_list_array
from furrow.llm.screening import KeyFunction, count_shared_keys
from furrow.llm.words import TokenizedTexts
from furrow.operators.components import find_connected_components
from furrow.operators.prefilters import prefilter
from furrow.operators.skew import lookup_join_with_counts, with_group_aggregates
from furrow.sources.workspace import stage

# These two hashes form a 128-bit text id, wide enough to make collisions negligible in any corpus.
TEXT_ID_COLUMNS = ["owner", "owner_check"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their sets of `shingle_words`-word shingles have a Jaccard similarity >= `threshold`.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words is a
    single shingle, and a text with no words never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"shingles need a word, and the threshold must be above 0 and at most 1; got {self}"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def min_overlap(self, size_col: str) -> Column:
        """Return the minimum number of shingles a set of size `size_col` must share with any similar set."""
        numerator, denominator = self.exact_threshold.as_integer_ratio()
        return expr(
            f"(bigint({size_col}) * {numerator} + {denominator - 1}) div {denominator}"
        )


def text_id() -> list[Column]:
    """Return the expressions that compute `TEXT_ID_COLUMNS` from the `text` column."""
    return [
        xxhash64("text").alias("owner"),
        xxhash64(lit("check"), "text").alias("owner_check"),
    ]


def deduplicate_texts(unit_index: DataFrame) -> DataFrame:
    """Collapse exact duplicates, returning the first `place` and `n_rows` per `TEXT_ID_COLUMNS` and `n_keys`."""
    return stage(
        unit_index.groupBy(*TEXT_ID_COLUMNS, "n_keys").agg(
            F.min("place").alias("place"), count("*").alias("n_rows")
        )
    )


def build_candidate_sets(
    units: DataFrame,
    distinct_texts: DataFrame,
    similarity: SimilarityConfig,
    key_fn: KeyFunction,
    min_shared: Column,
) -> DataFrame:
    """Return `place`, `node`, `shingles` and `size` for texts that share at least `min_shared` keys with others.

    `distinct_texts` is the output of `deduplicate_texts`. Texts with a higher fraction of shared keys get lower node
    ids, so the original of many near-duplicates becomes their hub.
    """

    def compute_shingle_sets(chunk: pa.Array) -> pa.Array:
        return to_list_array(
            *TokenizedTexts.of(chunk).shingle_sets(similarity.shingle_words)
        )

    n_keys = distinct_texts.agg(F.sum("n_keys")).first()[0] or 0
    shared_counts = count_shared_keys(units.select(*text_id(), "text"), key_fn, n_keys)
    uniqueness = ceil(127 * greatest(1 - try_divide("n_shared", "n_keys"), lit(0)))
    node_id = shiftleft(uniqueness, 56) + monotonically_increasing_id()
    candidates = distinct_texts.join(shared_counts, "owner").filter(
        col("n_shared") >= min_shared
    )
    nodes = stage(candidates.select("place", node_id.alias("node")))
    candidate_texts = (
        prefilter(units, nodes, ["place"]).join(nodes.hint("merge"), "place").distinct()
    )
    candidate_sets = candidate_texts.select(
        "place",
        "node",
        apply_text_udf(compute_shingle_sets, "text", "array<bigint>").alias("shingles"),
    )
    return candidate_sets.withColumn("size", size("shingles"))


def with_duplicate_groups(
    unit_index: DataFrame,
    distinct_texts: DataFrame,
    candidate_sets: DataFrame,
    edges: DataFrame,
) -> DataFrame:
    """Add the `place` of each unit's first exact copy (`first_copy`) and of its component's first unit (`first`).

    A unit whose text is not in `distinct_texts` forms a singleton group.
    """
    with_roots = candidate_sets.select("node", "place").join(
        find_connected_components(edges), "node", "left"
    )
    members = stage(with_roots.selectExpr("place", "nvl(root, node) AS root"))
    grouped = with_group_aggregates(members, ["root"], first=F.min("place"))
    group_lookup = distinct_texts.join(grouped, "place", "left").selectExpr(
        *TEXT_ID_COLUMNS, "n_rows", "place AS first_copy", "first"
    )
    return lookup_join_with_counts(
        unit_index, group_lookup, TEXT_ID_COLUMNS, "left"
    ).selectExpr(
        *unit_index.columns,
        "nvl(first_copy, place) AS first_copy",
        "coalesce(first, first_copy, place) AS first",
    )
