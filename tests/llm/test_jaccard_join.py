"""Tests that the Jaccard join finds the same groups and pairs as a brute-force pairwise comparison."""

import itertools

import numpy as np
import pytest

from furrow.llm import linking, screening
from furrow.llm.batches import counts_to_offsets
from furrow.llm.jaccard_join import drop_near_duplicates, jaccard_groups, similar_pairs
from furrow.llm.near_duplicates import SimilarityConfig
from tests.comparison import create_df, collect_sorted_tuples
from tests.llm.texts import (
    connected_components,
    create_documents_df,
    replace_random_words,
    is_similar,
    random_words,
    shingles,
)


def make_edge_case_texts():
    long_words = random_words("long", 30_000)
    chain_words = random_words("chain", 400)
    boilerplate = random_words("stock", 30)
    word_lists = [
        *(
            replace_random_words(random_words("close", 300), seed, 2)
            for seed in range(40)
        ),
        *(
            replace_random_words(random_words("borderline", 70), seed, seed % 3 + 1)
            for seed in range(90)
        ),
        *(chain_words[start : start + 100] for start in range(0, 300, 12)),
        *(boilerplate + random_words(seed, seed % 12) for seed in range(60)),
        *(random_words(seed, 50) for seed in range(100, 120)),
        *(random_words("three in four", n_words) for n_words in (7, 8)),
        *(random_words("just below", n_words) for n_words in (78, 103)),
        long_words,
        replace_random_words(long_words, 1, 50),
    ]
    short_texts = [
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "a a a a a a a a",
        "A a a a a",
        "",
        "",
        " \n",
        None,
    ]
    return [*map(" ".join, word_lists), *short_texts, *[" ".join(boilerplate)] * 30]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_SETS", 7)
    monkeypatch.setattr(linking, "MIN_TIED_SETS", 5)
    monkeypatch.setattr(screening, "KEYS_IN_MEMORY", 5000)


def test_groups_match_brute_force(spark, small_blocks, without_broadcasts):
    texts = make_edge_case_texts()
    shingle_sets = list(map(shingles, texts))
    representative_ids = [
        texts.index(text) if shingle_set else doc_id
        for doc_id, (text, shingle_set) in enumerate(
            zip(texts, shingle_sets, strict=True)
        )
    ]
    expected = list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            connected_components(shingle_sets),
            representative_ids,
            strict=True,
        )
    )
    groups_df = jaccard_groups(create_documents_df(spark, enumerate(texts)))
    assert (
        collect_sorted_tuples(
            groups_df.select(
                "doc_id", "n_shingles", "component_id", "representative_id"
            )
        )
        == expected
    )


def test_pairs_match_brute_force_with_custom_threshold(spark, small_blocks):
    texts = make_edge_case_texts()
    shingle_sets = {texts.index(text): shingles(text, 3) for text in texts}
    expected = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b], 0.625)
    ]
    assert (
        collect_sorted_tuples(
            similar_pairs(
                create_documents_df(spark, enumerate(texts)),
                SimilarityConfig(3, 0.625),
                orders=4,
            )
        )
        == expected
    )


def test_near_duplicates_of_one_text_avoid_all_pairs_comparison(
    spark, small_blocks, monkeypatch
):
    candidate_counts = []
    original_verify = linking._verify

    def count_and_verify(sets_df, candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(sets_df, candidates_df, *args)

    monkeypatch.setattr(linking, "_verify", count_and_verify)
    texts = [
        " ".join(
            replace_random_words(random_words("original", 200), seed, min(seed, 2))
        )
        for seed in range(700)
    ]
    assert collect_sorted_tuples(
        jaccard_groups(create_documents_df(spark, enumerate(texts)))
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(candidate_counts) < 2 * len(texts)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    a, b, c = (random_words(seed, 100) for seed in "abc")
    unique_rows = [
        (1, " ".join(a)),
        (1, " ".join(b)),
        (5, ""),
        (6, ""),
        (7, None),
        (None, " ".join(c)),
    ]
    duplicate_rows = [
        unique_rows[0],
        unique_rows[2],
        (3, " ".join(replace_random_words(a, 1, 1))),
        (None, " ".join(b)),
        unique_rows[-1],
    ]
    docs_df = create_documents_df(spark, unique_rows + duplicate_rows)
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns and collect_sorted_tuples(
        result_df
    ) == collect_sorted_tuples(create_documents_df(spark, unique_rows))


def test_shared_keys_are_never_undercounted(spark, small_blocks):
    def extract_keys(texts):
        key_arrays = [
            np.array(text.split(), np.int64) * 0x1234567890ABCDE
            for text in texts.to_pylist()
        ]
        return np.concatenate(key_arrays), counts_to_offsets(
            [len(keys) for keys in key_arrays]
        )

    rows = [
        (11, "1 2 3"),
        (11, "1 2 3"),
        (12, "3 4 5"),
        (13, "3 5 6"),
        (14, "7 8"),
        (14, "7 8"),
    ]
    counts = dict(
        screening.count_shared_keys(
            create_df(spark, rows, "owner long, text string"), extract_keys, 8
        ).collect()
    )
    assert (
        counts.keys() == {11, 12, 13}
        and counts[11] >= 1
        and counts[12] == counts[13] == 2
    )


@pytest.mark.parametrize("settings", [(0, 0.75), (5, 0), (5, 1.1)])
def test_similarity_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)
