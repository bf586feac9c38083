"""Tests for statistical randomness checks and secret scanning. All keys and passwords are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from furrow.llm.jobs import secret_spans
from furrow.llm.randomness import (
    ALPHABETS,
    P_VALUE_THRESHOLDS,
    run_randomness_tests,
    chi_squared_tail,
    combined_p_value,
    infer_encoding,
    select_fdr_threshold,
)
from furrow.llm.secret_scan import find_secrets, redact_secrets
from tests.comparison import collect_sorted_tuples
from tests.llm.texts import create_documents_df

BASE62 = ALPHABETS["base62"]


def make_fake_key(seed, length=32, alphabet=BASE62):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", match)
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@pytest.mark.parametrize(
    ("statistic", "degrees"), [(3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63)]
)
def test_chi_squared_tail_matches_reference_values(statistic, degrees):
    assert chi_squared_tail(statistic, degrees) == pytest.approx(0.05, abs=1e-4)


@pytest.mark.parametrize("encoding", ALPHABETS)
def test_random_strings_have_approximately_uniform_p_values(encoding):
    alphabet = ALPHABETS[encoding]
    p_values = np.sort(
        [
            combined_p_value(make_fake_key(seed, 40, alphabet), alphabet)
            for seed in range(500)
        ]
    )
    assert np.abs(p_values - np.linspace(0, 1, 500)).max() < 0.1
    assert infer_encoding(alphabet) == encoding


@pytest.mark.parametrize(
    ("token", "test"),
    [
        ("aZ3aaZ3ZZa3aZ33aZaZ3a3ZaaZ", "symbol uniformity"),
        ("thequickbrownfxjmpsvlazyDg", "class uniformity"),
        ("qwhzkemxbrtPLAYVCKDJWU7291", "runs"),
        ("ab0CDe2FGhiJ4lMNop6RStuV9xYZ", "serial correlation"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(token, test):
    p_values = run_randomness_tests(token, BASE62)
    assert min(p_values, key=p_values.get) == test and p_values[test] < 0.001


def test_threshold_controls_fdr_and_increases_only_when_needed():
    rng = np.random.default_rng(0)
    key_p_values = rng.uniform(size=5000)
    non_key_p_values = rng.beta(0.2, 12, size=20_000)
    keys_only_threshold, mixed_threshold = (
        select_fdr_threshold(
            [(p > threshold).sum() for threshold in P_VALUE_THRESHOLDS], 0.05
        )
        for p in (key_p_values, np.append(key_p_values, non_key_p_values))
    )
    assert (
        keys_only_threshold
        == P_VALUE_THRESHOLDS[0]
        < mixed_threshold
        < P_VALUE_THRESHOLDS[-1]
    )
    assert (non_key_p_values > mixed_threshold).sum() <= 0.07 * (
        (non_key_p_values > mixed_threshold).sum()
        + (key_p_values > mixed_threshold).sum()
    )


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "paſſwd",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        "short",
        "AKIA",
        "A1B2C3",
        "😀",
        " ",
    ]
    parts += ["0123456789abcdef", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (0, texts[0]),
        (1, None),
        (2, "é" * 300_000 + " secret=12345678"),
    ]
    findings = find_secrets(create_documents_df(spark, rows)).collect()
    spans = [
        (doc_id, [tuple(span) for span in spans if span.kind != "random"])
        for doc_id, spans in findings
    ]
    assert sorted(spans, key=repr) == sorted(
        ((doc_id, find_pattern_spans(text or "")) for doc_id, text in rows), key=repr
    )


def test_detects_random_keys_and_ignores_identifiers(spark):
    keys = [
        make_fake_key(seed, 24 + seed % 40, alphabet)
        for alphabet in ALPHABETS.values()
        for seed in range(30)
    ]
    texts = [
        (
            f"é see https://example.org/a/long/path/to/files/{key}"
            if key.isalnum()
            else f"é {key}."
        )
        for key in keys
    ]
    identifiers = (
        "AbstractSingletonProxyFactoryBean2 test_that_the_1st_row_is_kept Donaudampfschifffahrt "
        + "0" * 30
        + "1"
    )
    spans_by_doc = dict(
        find_secrets(
            create_documents_df(spark, [*enumerate(texts), (-1, identifiers)])
        ).collect()
    )

    def is_detected(doc_id):
        return any(
            keys[doc_id] in texts[doc_id][start:end]
            for kind, start, end in spans_by_doc[doc_id]
            if kind == "random"
        )

    assert (
        np.mean(list(map(is_detected, range(len(keys))))) >= 0.97
        and spans_by_doc[-1] == []
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    hex_key = make_fake_key(1, 40, ALPHABETS["hex"])
    rows = [
        (1, f'é token = "{hex_key}", then {make_fake_key(2)}'),
        (2, "nothing here"),
        (3, None),
    ]
    docs = create_documents_df(spark, rows).selectExpr("*", "7L AS n_chars")
    redacted = redact_secrets(docs)
    assert redacted.dtypes == docs.dtypes
    expected = [
        (1, 'é [REDACTED]", then [REDACTED]', 30),
        (2, "nothing here", 12),
        (3, None, 7),
    ]
    assert (
        collect_sorted_tuples(redacted.select("doc_id", "text", "n_chars")) == expected
    )


def test_job_returns_sha256_of_pattern_spans(spark, data_dir):
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = secret_spans(spark, data_dir).collect()
    assert len(rows) == len(texts) and any("random" in row.spans for row in rows)
    for row in rows:
        expected = [
            "{}:{}:{}".format(*span) for span in find_pattern_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected) and set(
            expected
        ) <= set(row.spans.split(","))
