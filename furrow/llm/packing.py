"""Pack tokenised documents into training sequences with little padding and few splits.

Each document is split into full-length pieces and one shorter remainder. The histogram of piece lengths defines a
cutting-stock problem, whose solution gives the number of sequences to fill with each pattern. Pieces are then ranked
within each length. Rank alone determines a piece's position, so each task only processes a small share of the pieces.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    get,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from furrow.functions.literals import typed_literal, literal_table
from furrow.llm.batches import (
    pack_binary_array,
    unpack_binary_array,
    iter_chunk_slices,
    concat_ranges,
    release_memory,
    to_list_array,
)
from furrow.llm.cutting_stock import Pattern, solve_cutting_stock
from furrow.llm.tokens import TextEncoder
from furrow.sources.workspace import stage

_TEXT_BYTES_PER_BATCH = 2 << 20
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, packed_ids binary"
)
# A slot holds `n_pieces` pieces of one length, starting at `first_rank`, in groups of `side_by_side` adjacent pieces.
# Groups start every `stride` tokens from `first_position`, a token offset into the concatenation of all sequences.
_SLOT_SCHEMA = "length int, first_rank bigint, n_pieces bigint, side_by_side int, first_position bigint, stride int"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold at most `capacity` tokens, and every document ends with `end_id`.

    Some corpora pack poorly without further splits, e.g. when every piece is just over half the capacity. If padding
    would exceed `max_padding` times the token count, the pieces of the least efficient patterns are concatenated
    instead and split at sequence boundaries.
    """

    capacity: int = 1024
    end_id: int = 0
    max_padding: float = 0.005

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.end_id < 0 or self.max_padding < 0:
            raise ValueError(
                f"the capacity must be positive, and no setting can be negative; got {self}"
            )


DEFAULT_PACKING_CONFIG = PackingConfig()


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = DEFAULT_PACKING_CONFIG
) -> DataFrame:
    """Tokenise documents (`doc_id`, `text`) with a local `tokenizers` file and assign each token a sequence position.

    Returns one row per piece, with `doc_id`, its `start` in the document, its `length` and `ids`, the document's
    `doc_tokens`, the `sequence_id` and its `offset` in that sequence. Sequences are numbered and filled contiguously
    from 0.

    A null or empty text yields only the end id, and long texts are never truncated. Every row is packed, including
    those with a null or duplicate id; pieces of equal length are ranked by id and start. Extra columns are ignored,
    and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_dtype = np.min_scalar_type(
        max(config.end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1)
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                ids, offsets = encoder.encode(batch["text"][chunk])
                yield _split_documents(
                    batch["doc_id"][chunk], ids.astype(id_dtype), offsets, config
                )
        del encoder
        release_memory()

    def unpack_ids(packed_ids: pa.Array) -> pa.Array:
        ids, offsets = unpack_binary_array(packed_ids, id_dtype)
        return to_list_array(ids.astype(np.int32), offsets)

    pieces = stage(
        docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
            encode_and_split, _PIECE_SCHEMA
        )
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    # There are at most three patterns per length, regardless of corpus size.
    slots = literal_table(
        docs.sparkSession,
        _build_slots(solve_cutting_stock(histogram, config.capacity), config),
        _SLOT_SCHEMA,
    )
    release_memory()
    positioned = _assign_sequence_positions(
        _rank_within_length(pieces, histogram, config.capacity),
        slots,
        config.capacity,
        id_dtype.itemsize,
    )
    return positioned.withColumn(
        "ids", arrow_udf(unpack_ids, "array<int>")("packed_ids")
    ).drop("packed_ids")


def assemble_sequences(
    packed: DataFrame, config: PackingConfig = DEFAULT_PACKING_CONFIG, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per sequence, with its `ids` and piece `offsets`.

    Each sequence is padded to the capacity unless its `n_tokens` is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    n_padding = f"IF(bit_count(n_tokens) = 1, 0, int({config.capacity} - n_tokens))"
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.offset AS offsets",
            f"flatten(pieces.ids) || array_repeat({pad_id}, {n_padding}) AS ids",
        )
    )


def _split_documents(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, config: PackingConfig
) -> pa.RecordBatch:
    ids = np.insert(ids, offsets[1:], config.end_id)
    offsets = offsets + np.arange(len(offsets))
    doc_tokens = np.diff(offsets)
    n_pieces = -(-doc_tokens // config.capacity)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    starts = concat_ranges(0, n_pieces) * config.capacity
    piece_offsets = np.append(offsets[doc_indices] + starts, len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": np.diff(piece_offsets),
            "doc_tokens": doc_tokens[doc_indices],
            "packed_ids": pack_binary_array(ids, piece_offsets),
        }
    )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based `rank` within each length. A length with n pieces is salted into sqrt(n) buckets for ranking."""
    n_buckets = typed_literal(
        [math.isqrt(histogram.get(length, 1)) for length in range(capacity + 1)],
        "array<bigint>",
    )
    salt = pmod(xxhash64("doc_id", "start"), get(n_buckets, col("length").cast("int")))
    salted = pieces.withColumn("lane", salt)
    bucket_counts = salted.groupBy("length", "lane").count()
    rank_offsets = bucket_counts.selectExpr(
        "length",
        "lane",
        "sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS before",
    )
    rank = (
        col("before")
        + row_number().over(
            Window.partitionBy("length", "lane").orderBy("doc_id", "start")
        )
        - 1
    )
    return salted.join(
        rank_offsets.hint("shuffle_hash"), ["length", "lane"]
    ).withColumn("rank", rank)


def _build_slots(plan: Counter[Pattern], config: PackingConfig) -> list[dict[str, int]]:
    slots, next_rank, position = [], Counter(), 0

    def add_slot(
        length: int, n_pieces: int, group_size: int, first_position: int, stride: int
    ) -> None:
        slot = {
            "n_pieces": n_pieces,
            "side_by_side": group_size,
            "first_position": first_position,
            "stride": stride,
        }
        slots.append({"length": length, "first_rank": next_rank[length], **slot})
        next_rank[length] += n_pieces

    accepted_patterns, leftover_counts = _enforce_padding_limit(plan, config)
    for pattern, n_sequences in accepted_patterns.items():
        for length, count in Counter(pattern).items():
            add_slot(
                length,
                count * n_sequences,
                count,
                position + sum(pattern[: pattern.index(length)]),
                config.capacity,
            )
        position += n_sequences * config.capacity
    for length, count in leftover_counts.items():
        add_slot(length, count, 1, position, length)
        position += count * length
    return slots


def _enforce_padding_limit(
    plan: Counter[Pattern], config: PackingConfig
) -> tuple[Counter[Pattern], Counter[int]]:
    """Return the fullest patterns that fit the padding budget, and a length histogram of the leftover pieces."""
    padding_budget = config.max_padding * sum(
        sum(pattern) * n_sequences for pattern, n_sequences in plan.items()
    )
    accepted_patterns = Counter()
    leftover_counts = Counter()
    for pattern in sorted(
        plan, key=lambda pattern: (sum(pattern), pattern), reverse=True
    ):
        padding = config.capacity - sum(pattern)
        accepted_patterns[pattern] = (
            min(plan[pattern], int(padding_budget // padding))
            if padding
            else plan[pattern]
        )
        padding_budget -= padding * accepted_patterns[pattern]
        for length in pattern:
            leftover_counts[length] += plan[pattern] - accepted_patterns[pattern]
    return +accepted_patterns, +leftover_counts


def _assign_sequence_positions(
    ranked: DataFrame, slots: DataFrame, capacity: int, id_bytes: int
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, splitting pieces that cross a sequence boundary in two."""
    return (
        ranked.join(broadcast(slots), "length")
        .withColumn("nth", expr("rank - first_rank"))
        .filter("nth >= 0 AND nth < n_pieces")
        .withColumn(
            "position",
            expr(
                "first_position + nth div side_by_side * stride + nth % side_by_side * length"
            ),
        )
        .withColumn("room", expr(f"{capacity} - position % {capacity}"))
        .selectExpr(
            "*",
            "stack(2, 0L, least(length, room), room, length - room) AS (skipped, taken)",
        )
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "doc_tokens",
            f"(position + skipped) div {capacity} AS sequence_id",
            f"(position + skipped) % {capacity} AS offset",
            f"substring(packed_ids, int(skipped * {id_bytes} + 1), int(taken * {id_bytes})) AS packed_ids",
        )
    )
