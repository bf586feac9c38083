"""Weakly supervised toxicity model: infer token labels from text labels, fit a span tagger, and score each text."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from furrow.llm.batches import (
    list_parent_indices,
    concat_ranges,
    to_list_array,
    to_struct_array,
)
from furrow.llm.crf import TokenSequences, Crf, minimise_lbfgs
from furrow.llm.words import NON_ALPHANUMERIC, TokenizedTexts, hash_bytes, mix64

MODEL_SCHEMA = "features array<bigint>, weights array<double>, bias double, cohesion double, calibration array<double>"
PREDICTION_TYPE = "score double, spans array<struct<start bigint, end bigint>>"

# Unicode ranges of non-ASCII spaces and punctuation: Latin-1, General Punctuation, and CJK.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_SHORTEST_STEM, _LONGEST_STEM = 4, 12
# A toxicity cue must be at least this many times as frequent in toxic texts as in non-toxic ones.
_MIN_CUE_LIFT = 10
_MIN_WEIGHT = 0.01
_INITIAL_LOG_ODDS = -3.0
_CALIBRATION_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of `features`, a CRF `tagger`, and `calibration` coefficients that map its marginals to a score.

    A token's features are its word and its prefixes (stems), so inflected forms are recognised.
    """

    features: pd.Index
    tagger: Crf
    calibration: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, is_toxic: np.ndarray, toxic_prior: float) -> Self:
        """Fit the model on a sample of labelled texts. `toxic_prior` is the fraction of toxic texts in the corpus.

        Token labels are inferred from text labels: a token is toxic if its text is toxic and it has a cue, a feature
        with a large and statistically significant lift in toxic texts. Near-duplicates of earlier texts are dropped,
        because the words of a heavily duplicated text would otherwise look like cues.
        """
        is_original = _non_duplicate_mask(_tokenize(texts))
        words = _tokenize(texts.filter(is_original))
        is_toxic = is_toxic[is_original]
        if is_toxic.all() or not is_toxic.any():
            return cls.untrained()
        hashed = _build_hashed_sequences(words)
        feature_ids, features = pd.factorize(hashed.feature_numbers)
        sequences = hashed._replace(feature_numbers=feature_ids)
        tagger = Crf.fit(
            sequences, _infer_token_labels(words, sequences, is_toxic), len(features)
        )
        is_selected = np.abs(tagger.weights) >= _MIN_WEIGHT
        marginals = replace(tagger, weights=tagger.weights * is_selected).marginals(
            sequences
        )
        calibration = _fit_calibration(
            _calibration_features(words, marginals), is_toxic, toxic_prior
        )
        return cls(
            pd.Index(features[is_selected]),
            replace(tagger, weights=tagger.weights[is_selected]),
            calibration,
        )

    @classmethod
    def untrained(cls) -> Self:
        """Return a fallback model that tags no tokens as toxic."""
        return cls.from_row(
            [], [], _INITIAL_LOG_ODDS, 0.0, [_INITIAL_LOG_ODDS, 0, 0, 0]
        )

    @classmethod
    def from_row(
        cls,
        features: Sequence[int],
        weights: Sequence[float],
        bias: float,
        cohesion: float,
        calibration: Sequence[float],
    ) -> Self:
        """Deserialise a model from the row produced by `as_table`."""
        return cls(
            pd.Index(features, np.int64),
            Crf(np.array(weights, float), bias, cohesion),
            np.array(calibration),
        )

    def as_table(self) -> pa.Table:
        """Serialise the model as a single row with `MODEL_SCHEMA`, for transfer or storage."""
        values = (
            self.features.to_numpy(),
            self.tagger.weights,
            self.tagger.bias,
            self.tagger.cohesion,
            self.calibration,
        )
        return pa.table(
            [[value] for value in values],
            ["features", "weights", "bias", "cohesion", "calibration"],
        )

    def verdicts(self, texts: pa.Array) -> pa.Array:
        """Predict each text's `score` and the `spans` of tokens whose probability of being toxic exceeds 0.5."""
        words = _tokenize(texts)
        hashed = _build_hashed_sequences(words)
        feature_ids = self.features.get_indexer(hashed.feature_numbers)
        is_known = feature_ids >= 0
        sequences = hashed._replace(
            feature_types=hashed.feature_types[is_known],
            feature_numbers=feature_ids[is_known],
        )
        marginals = self.tagger.marginals(sequences)
        first_tokens, last_tokens = words.marked_runs(marginals > 0.5)
        return to_struct_array(
            score=_sigmoid(
                _calibration_features(words, marginals) @ self.calibration
            ).round(9),
            spans=to_list_array(
                to_struct_array(**words.spans(first_tokens, last_tokens)),
                first_tokens.searchsorted(words.bounds),
            ),
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the texts, replace Unicode punctuation with spaces, and split them into words.

    Both normalisation steps map one code point to one, so offsets remain valid for the original text.
    """
    return TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        NON_ALPHANUMERIC,
    )


def _build_hashed_sequences(words: TokenizedTexts) -> TokenSequences:
    """Build one token sequence per text, with feature hashes in place of feature ids."""
    types, type_hashes = pd.factorize(words.hashes)
    token_by_type = np.empty(len(type_hashes), np.int64)
    token_by_type[types] = np.arange(len(types))
    starts = words.starts[token_by_type]
    lengths = (words.ends - words.starts)[token_by_type]
    n_stems = np.clip(lengths - _SHORTEST_STEM, 0, _LONGEST_STEM - _SHORTEST_STEM + 1)
    stem_types = np.repeat(np.arange(len(token_by_type)), n_stems)
    stem_hashes = mix64(
        hash_bytes(
            words.content,
            starts[stem_types],
            concat_ranges(starts + _SHORTEST_STEM, n_stems),
        )
    )
    has_previous = np.roll(words.words_left() > 1, 1)
    return TokenSequences(
        types,
        has_previous,
        np.append(np.arange(len(token_by_type)), stem_types),
        np.append(type_hashes, stem_hashes),
    )


def _non_duplicate_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the texts that share at most half of their three-word shingles with earlier texts."""
    shingles, offsets = words.shingle_sets(3)
    n_seen = np.bincount(
        list_parent_indices(offsets), pd.Index(shingles).duplicated(), len(offsets) - 1
    )
    return 2 * n_seen <= np.diff(offsets)


def _infer_token_labels(
    words: TokenizedTexts, sequences: TokenSequences, is_toxic: np.ndarray
) -> np.ndarray:
    text_indices = list_parent_indices(words.bounds)
    in_toxic_text = is_toxic[text_indices]
    # Count each word once per text so that a single repetitive text cannot skew the statistics.
    is_first_use = ~pd.Index(
        text_indices * len(sequences.types) + sequences.types
    ).duplicated()
    class_masks = (is_first_use & in_toxic_text, is_first_use & ~in_toxic_text)
    if not all(mask.any() for mask in class_masks):
        return np.zeros(len(sequences.types), bool)
    n_toxic, n_non_toxic = (
        np.bincount(
            sequences.feature_numbers,
            np.bincount(sequences.types, mask)[sequences.feature_types],
        )
        for mask in class_masks
    )
    base_rate = class_masks[0].sum() / is_first_use.sum()
    toxic_rate = (n_toxic + 1e-9) / (n_toxic + n_non_toxic + 2e-9)
    log_likelihood_ratio = n_toxic * np.log(
        toxic_rate / base_rate
    ) + n_non_toxic * np.log((1 - toxic_rate) / (1 - base_rate))
    has_min_lift = n_toxic * (1 - base_rate) >= _MIN_CUE_LIFT * n_non_toxic * base_rate
    is_cue = has_min_lift & (
        log_likelihood_ratio > math.log(1 + np.count_nonzero(n_toxic + n_non_toxic > 2))
    )
    return (
        in_toxic_text
        & (np.bincount(sequences.feature_types, is_cue[sequences.feature_numbers]) > 0)[
            sequences.types
        ]
    )


def _calibration_features(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, maximum marginal, and log-scaled expected toxic and total token counts."""
    text_indices = list_parent_indices(words.bounds)
    n_texts = len(words.counts)
    max_marginals = np.zeros(n_texts)
    np.maximum.at(max_marginals, text_indices, marginals)
    expected_counts = np.bincount(text_indices, marginals, n_texts)
    return np.column_stack(
        [
            np.ones(n_texts),
            max_marginals,
            np.log1p(expected_counts),
            np.log1p(words.counts / 100),
        ]
    )


def _fit_calibration(
    features: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Fit a logistic regression, reweighting the sample to match the class balance of the corpus."""
    initial_coefficients = np.append(
        math.log(toxic_prior / (1 - toxic_prior)), np.zeros(features.shape[1] - 1)
    )
    weights = np.where(
        is_toxic,
        toxic_prior / is_toxic.mean(),
        (1 - toxic_prior) / (1 - is_toxic.mean()),
    )

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        delta = coefficients - initial_coefficients
        value = weights @ (
            np.logaddexp(0, logits) - is_toxic * logits
        ) + _CALIBRATION_PENALTY / 2 * (delta @ delta)
        return (
            value,
            features.T @ (weights * (_sigmoid(logits) - is_toxic))
            + _CALIBRATION_PENALTY * delta,
        )

    return minimise_lbfgs(
        loss,
        initial_coefficients,
        weights @ features**2 + _CALIBRATION_PENALTY,
        iterations=100,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
