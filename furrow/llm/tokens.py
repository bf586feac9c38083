"""Encode texts to token ids using a `tokenizers` definition, with a word-level cache for speed.

A byte-level BPE tokenizer never merges across the start of a whitespace run. Texts can therefore be split into words
at those positions, and each distinct word only needs to be encoded once.
"""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from furrow.llm.batches import (
    counts_to_offsets,
    unpack_binary_array,
    from_list_array,
    concat_ranges,
)

_MAX_KNOWN_BYTES = 8 << 20
_WORDS_PER_CALL = 128
_CALLS_PER_BATCH = 64


class TextEncoder:
    """Produce the same ids as `Tokenizer.encode`, without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        # A task has one core, and each tokenizer thread would keep a word cache that outlives the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        if isinstance(self._tokenizer.model, BPE):
            self._tokenizer.model._resize_cache(0)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._works_word_by_word = _works_word_by_word(self._tokenizer)
        # A byte-level vocabulary represents each byte as one character.
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no tokens."""
        if not self._works_word_by_word:
            return self._encode_in_full(texts.fill_null(""))
        content, text_offsets = unpack_binary_array(texts)
        is_boundary = _word_boundary_mask(content)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_string_array(content, word_offsets).dictionary_encode()
        cache_indices = self._numbers_of(words.dictionary)[words.indices.to_numpy()]
        counts = np.diff(self._bounds)[cache_indices]
        return (
            self._ids[concat_ranges(self._bounds[cache_indices], counts)],
            counts_to_offsets(counts)[word_offsets.searchsorted(text_offsets)],
        )

    def _forget(self) -> None:
        self._known, self._ids, self._bounds = (
            pa.array([], pa.large_string()),
            np.zeros(0, np.uint32),
            counts_to_offsets([]),
        )

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._known.nbytes > _MAX_KNOWN_BYTES:
            self._forget()
        positions = pc.index_in(self._known, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        ids, offsets = self._encode_words(new_words)
        self._known = pa.concat_arrays([self._known, new_words])
        self._ids, self._bounds = np.append(self._ids, ids), np.append(
            self._bounds, len(self._ids) + offsets[1:]
        )
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in chunks joined at safe boundaries, then recover per-word offsets from token byte lengths."""
        content, word_offsets = unpack_binary_array(words)
        is_chunk_boundary = ~_word_boundary_mask(content)[word_offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_in_full(
            _to_string_array(content, word_offsets[is_chunk_boundary])
        )
        return ids, counts_to_offsets(self._token_bytes[ids]).searchsorted(word_offsets)

    def _encode_in_full(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = []
        for start in range(0, len(texts), _CALLS_PER_BATCH):
            batch = texts[start : start + _CALLS_PER_BATCH].to_pylist()
            id_lists += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return from_list_array(pa.array(id_lists, pa.list_(pa.uint32())))


def _works_word_by_word(tokenizer: Tokenizer) -> bool:
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and pre_tokenizer_config.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and all(
            re.fullmatch("[!-~]+", token.content) and not (token.lstrip or token.rstrip)
            for token in added_tokens
        )
    )


def _word_boundary_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space or line feed follows a known non-whitespace character.

    Only visible ASCII characters and two-byte characters from U+00C0 onwards are treated as known non-whitespace.
    """
    ends_visible_char = (content > 0x20) & (content < 0x7F)
    ends_visible_char[1:] |= (content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (
        (content[1:] == ord(" ")) | (content[1:] == ord("\n"))
    )
    return is_boundary


def _to_string_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )
