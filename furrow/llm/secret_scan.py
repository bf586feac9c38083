"""Detect passwords and keys in text using regex patterns and statistical randomness tests.

The scan takes two passes. The first tests every candidate token in the corpus for randomness and calibrates a p-value
threshold per encoding and length class, because short random strings are harder to distinguish from ordinary ones.
The second extracts the spans and needs no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline

from furrow.llm.batches import apply_text_udf
from furrow.llm.corpus import replace_text
from furrow.llm.randomness import (
    ALPHABETS,
    P_VALUE_THRESHOLDS,
    combined_p_value,
    infer_encoding,
    select_fdr_threshold,
)

FALSE_DISCOVERY_RATE = 0.05
REDACTION_PLACEHOLDER = "[REDACTED]"

# Known formats: a value assigned to a credential name, a cloud access key, and a long hexadecimal string.
SECRET_PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")

_MIN_ASSIGNED_CHARS = 8
_CANDIDATE_PATTERN = r"([A-Za-z0-9+/_-]{20,})={0,2}"
_CANDIDATE_PART_PATTERN = r"[A-Za-z0-9]{20,}"
_LONGEST_LENGTH_CLASS = 128
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_TEST_RESULTS_TYPE = pa.list_(
    pa.struct(
        {"stratum": pa.string(), "p_value": pa.float64(), "token_hash": pa.binary()}
    )
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int


class _ScoredCandidate(NamedTuple):
    row: int
    span: _Span
    token: str
    stratum: str
    p_value: float


@dataclass(frozen=True)
class SecretScanner:
    """Detect and redact secrets in a text column.

    `cuts` maps each stratum (encoding and length class) to the p-value above which a candidate is considered random.
    A candidate is a token of 20 or more characters in a single encoding that is neither a number nor a plain word.
    """

    cuts: Mapping[str, float]

    @classmethod
    def calibrated(
        cls, docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
    ) -> Self:
        """Build a scanner that controls the false discovery rate over the distinct candidate tokens in `docs`."""
        test_results = apply_text_udf(
            _compute_randomness_results,
            "text",
            "array<struct<stratum string, p_value double, token_hash binary>>",
        )
        n_above = array(
            *(count_if(col("p_value") > threshold) for threshold in P_VALUE_THRESHOLDS)
        )
        strata = (
            docs.select(inline(test_results))
            .distinct()
            .groupBy("stratum")
            .agg(n_above)
            .collect()
        )
        return cls(
            {
                stratum: select_fdr_threshold(counts, false_discovery_rate)
                for stratum, counts in strata
            }
        )

    def spans(self, text: Column | str) -> Column:
        """Return secret spans (`kind`, `start`, `end`) in code points, sorted by start, then `SECRET_KINDS` order."""
        data_type = "array<struct<kind string, start bigint, end bigint>>"
        return apply_text_udf(
            lambda texts: pa.array(self._find(texts), _SPANS_TYPE), text, data_type
        )

    def redacted(
        self, text: Column | str, placeholder: str = REDACTION_PLACEHOLDER
    ) -> Column:
        """Replace each secret span with `placeholder`, merging overlapping spans."""

        def redact(texts: pa.Array) -> pa.Array:
            texts_with_spans = zip(texts.to_pylist(), self._find(texts), strict=True)
            return pa.array(
                [
                    _replace(value, spans, placeholder)
                    for value, spans in texts_with_spans
                ],
                pa.string(),
            )

        return apply_text_udf(redact, text, "string")

    def _find(self, texts: pa.Array) -> list[list[_Span]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, pattern in SECRET_PATTERNS.items():
            for row, match in _iter_matches(texts, pattern):
                if kind != "assign" or len(match[1]) >= _MIN_ASSIGNED_CHARS:
                    spans_by_row[row].append(_Span(kind, *match.span()))
        last_end_by_row = defaultdict(int)
        for row, span, _, stratum, p_value in _score_candidates(texts):
            if span.start >= last_end_by_row[row] and p_value > self.cuts.get(
                stratum, P_VALUE_THRESHOLDS[0]
            ):
                spans_by_row[row].append(span)
                last_end_by_row[row] = span.end
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return `doc_id` and the `spans` of detected secrets for each row of `docs` (`doc_id`, `text`).

    Spans of the same kind never overlap; spans of different kinds may. Null or empty texts have no spans, and long
    texts are never truncated. Null and duplicate ids are passed through. Extra columns are ignored, and empty input
    returns an empty result.
    """
    return docs.select(
        "doc_id",
        SecretScanner.calibrated(docs, false_discovery_rate)
        .spans("text")
        .alias("spans"),
    )


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Replace the secrets that `find_secrets` detects with `REDACTION_PLACEHOLDER`.

    All rows and columns of `docs` are preserved, and null texts stay null.
    """
    return replace_text(
        docs, SecretScanner.calibrated(docs, false_discovery_rate).redacted("text")
    )


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs. Rows are prefiltered with Arrow, which is much faster than Python's `re`."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _score_candidates(texts: pa.Array) -> Iterator[_ScoredCandidate]:
    """Score each candidate token and then its alphanumeric parts, since a key may be the suffix of a path or name."""
    for row, match in _iter_matches(texts, _CANDIDATE_PATTERN):
        candidates = [(match[1], *match.span())]
        if not match[1].isalnum():
            parts = re.compile(_CANDIDATE_PART_PATTERN).finditer(
                match.string, *match.span()
            )
            candidates += [(part[0], *part.span()) for part in parts]
        for token, start, end in candidates:
            if not _is_word_or_number(token) and (encoding := infer_encoding(token)):
                length_class = min(
                    1 << len(token).bit_length() - 1, _LONGEST_LENGTH_CLASS
                )
                p_value = combined_p_value(token, ALPHABETS[encoding])
                yield _ScoredCandidate(
                    row,
                    _Span("random", start, end),
                    token,
                    f"{encoding} from {length_class}",
                    p_value,
                )


def _is_word_or_number(token: str) -> bool:
    return (
        token.isdigit() or token.isalpha() and (token.isupper() or token[1:].islower())
    )


def _compute_randomness_results(texts: pa.Array) -> pa.Array:
    results = [[] for _ in range(len(texts))]
    for row, _, token, stratum, p_value in _score_candidates(texts):
        results[row].append((stratum, p_value, xxhash.xxh3_64_digest(token.encode())))
    return pa.array(results, _TEST_RESULTS_TYPE)


def _replace(text: str | None, spans: list[_Span], placeholder: str) -> str | None:
    if not spans:
        return text
    parts, offset = [], 0
    for _, start, end in spans:
        if start >= offset:
            parts += [text[offset:start], placeholder]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
