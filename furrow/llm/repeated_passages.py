"""Remove passages that already appear in an earlier document or earlier in the same document.

Each line is treated as a paragraph. Paragraphs are joined on their MinHash band keys and verified by exact Jaccard
similarity. Only the first paragraph in each connected component of similar paragraphs is kept.

Paragraph similarity misses passages pasted into a longer paragraph. These are found by exact matching of excerpts:
sliding windows of `min_words` words. An excerpt's anchor is its n-gram with the lowest hash (its minimizer). Identical
excerpts have the same anchor, so only excerpts whose anchor occurs more than once need to be compared.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    struct,
)

from furrow.llm.batches import (
    unpack_binary_array,
    from_list_array,
    list_parent_indices,
    apply_text_udf,
    iter_chunk_slices,
    release_memory,
    run_start_mask,
    to_list_array,
    to_struct_array,
)
from furrow.llm.corpus import DOCUMENT_KEY, document_key
from furrow.llm.linking import find_spanning_edges
from furrow.llm.minhash import LshBanding
from furrow.llm.near_duplicates import (
    SimilarityConfig,
    build_candidate_sets,
    deduplicate_texts,
    text_id,
    with_duplicate_groups,
)
from furrow.llm.verification import JaccardVerifier
from furrow.llm.words import TokenizedTexts, sliding_reduce
from furrow.operators.prefilters import prefilter
from furrow.operators.sizes import with_join_hint
from furrow.operators.skew import lookup_join_with_counts
from furrow.sources.workspace import stage, staged_result

_REMOVAL_RESULT_TYPE = "text string, n_words bigint, n_removed_words bigint, removed array<struct<start bigint, end bigint>>"
_RUNS_TYPE = (
    "array<struct<anchor bigint, content bigint, word bigint, n_excerpts bigint>>"
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication.

    LSH bands are tuned so that paragraphs exactly at the `similarity` threshold collide with probability `recall`.
    More similar paragraphs collide more often, and exact duplicates always do. Passages shorter than `min_words`
    consecutive words are never removed, which preserves headings and stock phrases. Exact duplicates of at least that
    length are always found.
    """

    similarity: SimilarityConfig = SimilarityConfig()
    recall: float = 0.995
    max_hashes: int = 96
    min_words: int = 40

    def __post_init__(self) -> None:
        if self.min_words < 1:
            raise ValueError(f"min_words must be positive, got {self}")

    @property
    def banding(self) -> LshBanding:
        """The LSH banding that achieves the target recall."""
        return LshBanding.tuned(self.similarity.threshold, self.recall, self.max_hashes)

    @property
    def anchor_words(self) -> int:
        """The anchor length in words. Affects the cost of the search, but not its results."""
        return self.min_words - self.min_words // 4


DEFAULT_DEDUP_CONFIG = PassageDedupConfig()


def remove_repeated_passages(
    docs: DataFrame, rules: PassageDedupConfig = DEFAULT_DEDUP_CONFIG
) -> DataFrame:
    """Remove duplicate passages from documents (`doc_id`, `text`), keeping the occurrence with the smallest `doc_id`.

    Returns one row per input row, with `doc_id`, the remaining `text`, `n_words` before removal, `n_removed_words`,
    and `removed`, the removed spans as code point offsets into the original text. Whitespace following a span is also
    removed. An exact duplicate is removed from its first word to its last, even inside a longer paragraph. Within a
    document, a repeated excerpt is removed wherever it does not overlap its first occurrence.

    Null texts and texts without duplicates are returned unchanged. Texts of any length are processed in full.
    Duplicate rows are treated as one document and get identical results. Null ids sort last, and rows that share an id
    are ordered by text hash. Extra columns are ignored, and empty input produces empty output.
    """

    def deduplicate_batch(
        texts: pa.Array, lines: pa.Array, excerpts: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_passages(texts[chunk], lines[chunk], excerpts[chunk], rules)
                for chunk in iter_chunk_slices(texts)
            ]
        )

    annotated_docs = docs.select("doc_id", "text", *document_key()).join(
        with_join_hint(_find_duplicate_passages(docs, rules)), DOCUMENT_KEY, "left"
    )
    result = arrow_udf(deduplicate_batch, _REMOVAL_RESULT_TYPE)(
        "text", "lines", "excerpts"
    )
    return annotated_docs.select("doc_id", result.alias("cut")).select(
        "doc_id", "cut.*"
    )


@staged_result
def paragraph_groups(
    docs: DataFrame, rules: PassageDedupConfig = DEFAULT_DEDUP_CONFIG
) -> DataFrame:
    """Map the `place` of each non-blank paragraph to the `first` place in its component of similar paragraphs.

    `place` is a struct of the `DOCUMENT_KEY` columns and the zero-based `line` number.
    """
    similarity = rules.similarity
    banding = rules.banding

    def band_keys_from_texts(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return banding.keys(
            *TokenizedTexts.of(chunk).shingles(similarity.shingle_words)
        )

    def band_keys_from_sets(shingle_sets: pa.Array) -> pa.Array:
        return to_list_array(*banding.keys(*from_list_array(shingle_sets)))

    lines = docs.select(*document_key(), "text").selectExpr(
        *DOCUMENT_KEY, r"posexplode(split(text, '\n')) AS (line, text)"
    )
    paragraphs = lines.filter(col("text").rlike(r"\S")).select(
        struct(*DOCUMENT_KEY, "line").alias("place"), "text"
    )
    paragraph_index = stage(
        paragraphs.select("place", *text_id(), lit(banding.bands).alias("n_keys"))
    )
    distinct_texts = deduplicate_texts(paragraph_index)
    candidates = build_candidate_sets(
        paragraphs, distinct_texts, similarity, band_keys_from_texts, lit(1)
    )
    candidate_sets = stage(candidates).withColumn(
        "keys", arrow_udf(band_keys_from_sets, "array<bigint>")("shingles")
    )
    edges = find_spanning_edges(
        stage(candidate_sets), JaccardVerifier(similarity.exact_threshold)
    )
    return with_duplicate_groups(
        paragraph_index, distinct_texts, candidate_sets, edges
    ).select("place", "first")


@staged_result
def _find_duplicate_passages(docs: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """For each document with duplicates, return its duplicate `lines` and the start words of duplicate `excerpts`."""
    duplicate_lines = (
        paragraph_groups(docs, rules).filter("place != first").select("place.*")
    )
    duplicates = duplicate_lines.unionByName(
        _find_duplicate_excerpts(docs, rules), allowMissingColumns=True
    )
    return duplicates.groupBy(*DOCUMENT_KEY).agg(
        collect_set("line").alias("lines"), collect_set("word").alias("excerpts")
    )


def _find_duplicate_excerpts(docs: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Return the document key and start `word` of excerpts that together cover all duplicate excerpts.

    An excerpt is a duplicate if it starts after its first occurrence ends.
    """
    runs = _find_candidate_runs(docs, rules)
    start = struct(*DOCUMENT_KEY, "word")
    end = struct(*DOCUMENT_KEY, (col("word") + rules.min_words).alias("word"))
    content_stats = runs.groupBy("content").agg(
        F.min(end).alias("first_end"), count("*").alias("n_rows")
    )
    duplicates = lookup_join_with_counts(
        runs, content_stats.filter("n_rows > 1"), ["content"]
    ).filter(start >= col("first_end"))
    # A run is short enough to be covered by its first and last excerpts.
    return duplicates.selectExpr(
        *DOCUMENT_KEY,
        "explode(array_distinct(array(word, word + n_excerpts - 1))) AS word",
    )


@staged_result
def _find_candidate_runs(docs: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Return candidate duplicate excerpts as runs of `n_excerpts` starting at `word`, each with a `content` hash.

    Any two returned runs are either identical or share no excerpt. This already holds when all runs of an anchor are
    identical, e.g. inside a copied passage. All other runs are split into single excerpts.
    """

    def hash_excerpts(texts: pa.Array, start_words: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [
                _extract_excerpts(texts[chunk], start_words[chunk], rules)
                for chunk in iter_chunk_slices(texts)
            ]
        )
        release_memory()
        return result

    runs = _runs_with_shared_anchors(docs, rules)
    start_words = expr(
        "flatten(collect_set(sequence(word, word + n_excerpts - 1))) AS firsts"
    )
    starts_by_doc = stage(
        runs.filter("NOT all_equal").groupBy(*DOCUMENT_KEY).agg(start_words)
    )
    texts = prefilter(
        docs.select(*document_key(), "text"), starts_by_doc, DOCUMENT_KEY
    ).join(with_join_hint(starts_by_doc), DOCUMENT_KEY)
    excerpts_col = arrow_udf(
        hash_excerpts, "array<struct<content bigint, word bigint>>"
    )("text", "firsts")
    single_excerpts = texts.select(*DOCUMENT_KEY, inline(excerpts_col)).withColumn(
        "n_excerpts", lit(1)
    )
    return runs.filter("all_equal").drop("all_equal").unionByName(single_excerpts)


@staged_result
def _runs_with_shared_anchors(docs: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Return runs whose anchor occurs more than once, with `all_equal` set if that anchor's runs are identical."""
    runs_col = apply_text_udf(
        partial(_extract_anchored_runs, rules=rules), "text", _RUNS_TYPE
    )
    runs = stage(
        docs.select(*document_key(), "text").select(*DOCUMENT_KEY, inline(runs_col))
    )
    anchor_counts = runs.groupBy("anchor").agg(count("*").alias("n_rows"))
    candidates = stage(prefilter(runs, anchor_counts.filter("n_rows > 1"), ["anchor"]))
    all_equal = expr("min(content) = max(content) AS all_equal")
    shared_anchors = (
        candidates.groupBy("anchor")
        .agg(all_equal, count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    return lookup_join_with_counts(candidates, shared_anchors, ["anchor"]).drop(
        "anchor", "n_rows"
    )


def _extract_anchored_runs(texts: pa.Array, rules: PassageDedupConfig) -> pa.Array:
    """Group each text's excerpts into runs that share an anchor position. Hash ties resolve to the first n-gram."""
    words = TokenizedTexts.of(texts)
    hashes = words.ngrams(rules.anchor_words)
    anchors = sliding_reduce(
        np.minimum, hashes, rules.min_words - rules.anchor_words + 1
    )
    is_excerpt_start = words.words_left() >= rules.min_words
    is_run_start = run_start_mask(anchors)
    is_run_start[1:] |= ((hashes == anchors) | ~is_excerpt_start)[:-1]
    excerpt_starts = np.flatnonzero(is_excerpt_start)
    run_starts = np.flatnonzero(is_run_start[excerpt_starts])
    start_words = excerpt_starts[run_starts]
    counts = np.diff(run_starts, append=len(excerpt_starts))
    offsets = start_words.searchsorted(words.bounds)
    runs = to_struct_array(
        anchor=anchors[start_words],
        content=words.hash_runs(start_words, counts + rules.min_words - 1),
        word=start_words - words.bounds[list_parent_indices(offsets)],
        n_excerpts=counts,
    )
    return to_list_array(runs, offsets)


def _extract_excerpts(
    texts: pa.Array, start_words: pa.Array, rules: PassageDedupConfig
) -> pa.Array:
    """Return the content hash and word index of the excerpts at each text's `start_words`."""
    words, (word_indices, offsets) = TokenizedTexts.of(texts), from_list_array(
        start_words
    )
    hashes = words.hash_runs(
        words.bounds[list_parent_indices(offsets)] + word_indices, rules.min_words
    )
    return to_list_array(to_struct_array(content=hashes, word=word_indices), offsets)


def _remove_passages(
    texts: pa.Array, lines: pa.Array, excerpts: pa.Array, rules: PassageDedupConfig
) -> pa.Array:
    words = TokenizedTexts.of(texts)
    is_duplicate = _is_on_lines(words, texts, lines)
    word_indices, offsets = from_list_array(excerpts)
    is_excerpt_start = np.zeros_like(is_duplicate)
    is_excerpt_start[words.bounds[list_parent_indices(offsets)] + word_indices] = True
    is_duplicate |= sliding_reduce(np.maximum, is_excerpt_start[::-1], rules.min_words)[
        ::-1
    ]

    start_words, end_words = words.marked_runs(is_duplicate)
    meets_min_length = end_words - start_words + 1 >= rules.min_words
    start_words = start_words[meets_min_length]
    end_words = end_words[meets_min_length]
    offsets = start_words.searchsorted(words.bounds)
    removed_spans = to_list_array(
        to_struct_array(**words.spans(start_words, end_words)), offsets
    )
    return to_struct_array(
        text=pa.array(
            map(_remove_spans, texts.to_pylist(), removed_spans.to_pylist()),
            pa.string(),
        ),
        n_words=words.counts,
        n_removed_words=np.bincount(
            list_parent_indices(offsets), end_words - start_words + 1, len(texts)
        ).astype(np.int64),
        removed=removed_spans,
    )


def _is_on_lines(words: TokenizedTexts, texts: pa.Array, lines: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words that are on one of their text's listed `lines`."""
    content, text_offsets = unpack_binary_array(texts)
    # Insert a newline before every text so that newline positions are comparable with word positions.
    newline_positions = np.flatnonzero(
        np.insert(content, text_offsets, ord("\n")) == ord("\n")
    )
    line_numbers, offsets = from_list_array(lines)
    is_listed = np.zeros(len(newline_positions), bool)
    is_listed[
        newline_positions.searchsorted(words.text_starts)[list_parent_indices(offsets)]
        + line_numbers
    ] = True
    return is_listed[newline_positions.searchsorted(words.starts)]


def _remove_spans(text: str | None, spans: list[dict[str, int]]) -> str | None:
    if not spans:
        return text
    next_starts = [span["start"] for span in spans[1:]] + [len(text)]
    segments = [
        text[span["end"] : next_start].lstrip()
        for span, next_start in zip(spans, next_starts, strict=True)
    ]
    remaining = text[: spans[0]["start"]] + "".join(segments)
    return remaining if segments[-1] else remaining.rstrip()
