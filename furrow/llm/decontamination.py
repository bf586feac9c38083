"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's fingerprint is the minimum hash of its k-grams, where k is half the window length. Adjacent windows usually
share a fingerprint, so a text has far fewer fingerprints than windows. Identical windows always have identical
fingerprints, so there are no false negatives. Training and benchmark fingerprints are joined, each match is expanded
to its candidate windows, and the windows that also occur in the benchmark are merged into spans.

A bounded-size bitmap of the benchmark fingerprints filters out most training fingerprints during the scan.
"""

from collections.abc import Iterable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    inline,
    sort_array,
    struct,
)

from furrow.llm.batches import (
    apply_text_udf,
    run_start_mask,
    to_list_array,
    to_struct_array,
)
from furrow.llm.corpus import DOCUMENT_KEY, document_key, to_keyed_rows
from furrow.llm.words import NON_ALPHANUMERIC, TokenizedTexts, sliding_reduce
from furrow.operators.sizes import with_join_hint
from furrow.operators.skew import lookup_join
from furrow.sources.workspace import stage, staged_result

WINDOW_WORDS = 10

_BITS_PER_FINGERPRINT = 1024
_MAX_BITMAP_BITS = 1 << 28
_WINDOW_TYPE = "struct<window bigint, first_word bigint, last_word bigint, start bigint, end bigint>"
_FINGERPRINTS_TYPE = f"n_words bigint, prints array<struct<fingerprint bigint, windows array<{_WINDOW_TYPE}>>>"


@staged_result
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Flag the words in documents (`doc_id`, `text`) that match a window of a benchmark item (`item_id`, `text`).

    A window is `window_words` consecutive words of an item; a shorter item forms a single window. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Returns one row per input row, with `doc_id`,
    `n_words`, `n_hit` (the number of flagged words), the sorted `item_ids` of matching items, and the flagged `spans`
    as code point offsets.

    Null or empty texts have no words in either input, and long texts are not truncated. Each row is evaluated on its
    own text, regardless of its id. Items with a null id still flag words but are omitted from `item_ids`, which is
    deduplicated. Extra columns are ignored. An empty benchmark flags nothing, and empty `docs` produces no rows.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, got {window_words}")
    benchmark_windows = stage(_build_benchmark_windows(benchmark, window_words))
    lengths = [
        row.length for row in benchmark_windows.select("length").distinct().collect()
    ]
    fingerprints = stage(benchmark_windows.select("fingerprint").distinct())
    bitmap = docs.sparkSession.sparkContext.broadcast(_build_bitmap(fingerprints))

    fingerprints_col = apply_text_udf(
        lambda texts: _fingerprint_training_texts(texts, lengths, bitmap.value),
        "text",
        _FINGERPRINTS_TYPE,
    )
    fingerprinted_df = docs.select(
        "doc_id", *document_key(), fingerprints_col.alias("found")
    )
    training_df = stage(fingerprinted_df.select("doc_id", *DOCUMENT_KEY, "found.*"))
    candidates_df = lookup_join(
        training_df.select(*DOCUMENT_KEY, inline("prints")),
        fingerprints,
        ["fingerprint"],
    )
    matched_windows = stage(
        lookup_join(
            candidates_df.select(*DOCUMENT_KEY, inline("windows")),
            benchmark_windows.select("window").distinct(),
            ["window"],
        )
    )

    matched_items = lookup_join(
        matched_windows.select(*DOCUMENT_KEY, "window").distinct(),
        benchmark_windows.select("window", "item_id"),
        ["window"],
    )
    item_ids_df = matched_items.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return training_df.join(
        _merge_spans(matched_windows).join(item_ids_df, DOCUMENT_KEY),
        DOCUMENT_KEY,
        "left",
    ).selectExpr(
        "doc_id",
        "n_words",
        "nvl(n_hit, 0) AS n_hit",
        "nvl(item_ids, array()) AS item_ids",
        "nvl(spans, array()) AS spans",
        *DOCUMENT_KEY,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which `find_contamination` flags any word, preserving all input columns."""
    contaminated_keys = (
        find_contamination(docs, benchmark, window_words)
        .filter("n_hit > 0")
        .select(*DOCUMENT_KEY)
    )
    return (
        to_keyed_rows(docs)
        .join(with_join_hint(contaminated_keys), DOCUMENT_KEY, "anti")
        .select("row.*")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each benchmark item's distinct windows, with their `fingerprint` and `length`."""
    fingerprints_col = apply_text_udf(
        partial(_fingerprint_benchmark_texts, window_words=window_words),
        "text",
        _FINGERPRINTS_TYPE,
    )
    return (
        benchmark.select("item_id", inline(fingerprints_col["prints"]))
        .select("item_id", "fingerprint", inline("windows"))
        .selectExpr(
            "item_id", "fingerprint", "window", "last_word - first_word + 1 AS length"
        )
        .distinct()
    )


def _build_bitmap(fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap of 64-bit words, setting the bit indexed by each fingerprint's low-order bits."""
    n_bits = min(
        _BITS_PER_FINGERPRINT << fingerprints.count().bit_length(), _MAX_BITMAP_BITS
    )
    nonzero_words = (
        fingerprints.selectExpr(f"pmod(fingerprint, {n_bits}) AS bit")
        .groupBy(expr("bit div 64 AS number"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_words["number"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _merge_spans(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent windows into `spans`, and count the covered words as `n_hit`."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("first_word", "last_word")
    prev_max_end = F.max("last_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.distinct()
        .withColumn("opens_span", col("first_word") > prev_max_end + 1)
        .withColumn("span", count_if("opens_span").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(
            *map(
                expr,
                [
                    "max(last_word) - min(first_word) + 1 AS n_hit",
                    "min(start) AS start",
                    "max(end) AS end",
                ],
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum("n_hit").alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )


def _fingerprint_benchmark_texts(texts: pa.Array, window_words: int) -> pa.Array:
    words = TokenizedTexts.of(texts, NON_ALPHANUMERIC)
    window_lengths = np.repeat(np.minimum(words.counts, window_words), words.counts)
    lengths = np.unique(window_lengths).tolist()
    return _collect_fingerprints(
        words,
        {
            length: (_winnow(words, length), window_lengths == length)
            for length in lengths
        },
    )


def _fingerprint_training_texts(
    texts: pa.Array, lengths: Iterable[int], bitmap: np.ndarray
) -> pa.Array:
    def probe_bitmap(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run_starts = np.flatnonzero(run_start_mask(fingerprints))
        run_values = fingerprints[run_starts]
        is_set = (
            bitmap[(run_values >> 6) & (len(bitmap) - 1)] >> (run_values & 63) & 1 == 1
        )
        return fingerprints, np.repeat(
            is_set, np.diff(run_starts, append=len(fingerprints))
        )

    words = TokenizedTexts.of(texts, NON_ALPHANUMERIC)
    return _collect_fingerprints(
        words, {length: probe_bitmap(_winnow(words, length)) for length in lengths}
    )


def _winnow(words: TokenizedTexts, length: int) -> np.ndarray:
    """Return the fingerprint of the window of `length` words starting at each word."""
    k = (length + 1) // 2
    return sliding_reduce(np.minimum, words.ngrams(k), length - k + 1)


def _collect_fingerprints(
    words: TokenizedTexts, by_length: Mapping[int, tuple[np.ndarray, np.ndarray]]
) -> pa.Array:
    """Return each text's selected fingerprints, with the windows that produced them.

    `by_length` maps a window length to the fingerprint at each word position and a mask of the positions to include.
    """
    parts = [np.zeros((3, 0), np.int64)]
    for length, (fingerprints, is_selected) in by_length.items():
        first_words = np.flatnonzero(is_selected & (words.words_left() >= length))
        parts.append(
            np.stack([first_words, first_words + length - 1, fingerprints[first_words]])
        )
    entries = np.hstack(parts)
    text_indices = words.bounds.searchsorted(entries[0], "right") - 1
    order = np.argsort(text_indices, kind="stable")
    (first_words, last_words, fingerprints), text_indices = (
        entries[:, order],
        text_indices[order],
    )

    text_starts = words.bounds[text_indices]
    windows = to_struct_array(
        window=words.hash_runs(first_words, last_words - first_words + 1),
        first_word=first_words - text_starts,
        last_word=last_words - text_starts,
        **words.spans(first_words, last_words),
    )
    run_starts = np.flatnonzero(
        run_start_mask(fingerprints) | run_start_mask(text_indices)
    )
    groups = to_struct_array(
        fingerprint=fingerprints[run_starts],
        windows=to_list_array(windows, np.append(run_starts, len(first_words))),
    )
    text_offsets = text_indices[run_starts].searchsorted(np.arange(len(words.bounds)))
    return to_struct_array(
        n_words=words.counts, prints=to_list_array(groups, text_offsets)
    )
