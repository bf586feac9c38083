"""Tests for tokenization, the cutting-stock solver, and the round trip between documents and packed sequences."""

import json
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from furrow.llm import tokens
from furrow.llm.cutting_stock import solve_cutting_stock
from furrow.llm.jobs import packed_pieces, tokenizer_path
from furrow.llm.packing import PackingConfig, assemble_sequences, pack_documents
from furrow.llm.tokens import TextEncoder
from tests.llm.texts import create_documents_df, random_words

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "word",
    "é",
    "中",
    "😀",
    "'s",
    "'",
    "12",
    "?!",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def compute_padding_ratio(pieces, capacity):
    """Return the padding ratio, asserting that sequence IDs and offsets are contiguous and no sequence overflows."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return 1 - sequence_lengths.total() / (capacity * len(sequence_lengths))


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(monkeypatch, file_name):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_BYTES", 50_000)
    tokenizer_json = Path(os.path.dirname(tokenizer_path()), file_name).read_text()
    rng = random.Random(0)
    encoder = TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    special_token = json.loads(tokenizer_json)["added_tokens"][0]["content"]
    for n_texts in (0, 1, 400, 400, 400, 400):
        texts = [
            "".join(rng.choices([*FRAGMENTS, special_token], k=rng.randint(0, 40)))
            or None
            for _ in range(n_texts)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            text_token_ids.tolist()
            for text_token_ids in np.split(token_ids, offsets[1:])[:-1]
        ] == expected


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**11)))
def test_plan_allocates_exactly_one_slot_per_piece(histogram):
    slot_counts = Counter()
    for pattern, n_sequences in solve_cutting_stock(histogram, 30).items():
        assert 0 < sum(pattern) <= 30
        slot_counts.update(
            {length: count * n_sequences for length, count in Counter(pattern).items()}
        )
    assert slot_counts == histogram


def test_column_generation_finds_optimum_missed_by_greedy_packing():
    # Greedy longest-first packing needs 11,000 sequences.
    assert (
        solve_cutting_stock(
            {513: 6000, 258: 6000, 257: 6000, 254: 12_000}, 1024
        ).total()
        == 9000
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = [
        *(" ".join(random_words(seed, seed % 37)) for seed in range(300)),
        " ".join(random_words("long", 20_000)),
        None,
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (5, texts[5]),
        *((doc_id, "a copy") for doc_id in range(400, 600)),
    ]
    config = PackingConfig(capacity=64)
    packed_df = pack_documents(
        create_documents_df(spark, rows), tokenizer_path(), config
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, config).collect()
    }
    assert compute_padding_ratio(pieces, 64) < 0.01
    assert all(
        len(row.ids) == (row.n_tokens if row.n_tokens.bit_count() == 1 else 64)
        for row in sequences.values()
    )

    actual, expected = Counter(), Counter()
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[piece.offset : piece.offset + piece.length]
            == piece.ids
        )
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(piece.ids, piece.start)
        )
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(token_ids), *token) for token in enumerate(token_ids)
        )
    assert actual == expected


@pytest.mark.parametrize(("max_padding", "expected"), [(1, 7 / 16), (0, 0)])
def test_splits_pieces_as_needed_to_meet_max_padding(spark, max_padding, expected):
    docs_df = create_documents_df(spark, [(doc_id, " a" * 8) for doc_id in range(160)])
    pieces = pack_documents(
        docs_df,
        tokenizer_path(),
        PackingConfig(16, end_id=70_000, max_padding=max_padding),
    ).collect()
    assert compute_padding_ratio(pieces, 16) == expected
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.doc_id, piece.start))
    assert [token for piece in sorted_pieces for token in piece.ids] == (
        [257] * 8 + [70_000]
    ) * 160


def test_job_packs_every_sample_token_exactly_once(spark, data_dir, tokenizer):
    pieces = packed_pieces(spark, data_dir).orderBy("start").collect()
    pieces_by_doc = defaultdict(list)
    assert compute_padding_ratio(pieces, 1024) < 0.01
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, text in (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        position = 0
        for piece in pieces_by_doc[doc_id]:
            assert piece[1:5] == (
                position,
                piece.length,
                zlib.crc32(token_ids[position : position + piece.length]),
                len(token_ids),
            )
            position += piece.length
        assert position == len(token_ids)
