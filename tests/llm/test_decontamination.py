"""Tests that winnowing flags the same contaminated words as a brute-force comparison of all windows."""

import random
import re

import pytest

from furrow.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import create_df, collect_sorted_tuples
from tests.llm.texts import (
    create_documents_df,
    lower_ascii,
    random_words,
    with_clashing_columns,
)


def create_benchmark_df(spark, items):
    return with_clashing_columns(create_df(spark, items, "item_id long, text string"))


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(text, items, window_words):
    words = tokenize_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_words), window_words)
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + size]) in windows
        ):
            matched_positions.update(range(start, start + size))
            item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(item_ids - {None})


@pytest.mark.parametrize("window_words", [10, 7])
def test_contamination_matches_brute_force_on_small_vocabulary(
    request, spark, window_words
):
    if window_words == 7:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(window_words)

    def generate_text(n_words):
        return "".join(
            rng.choice(["ab", "AB", "é1"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [
        (i % 11, generate_text(length))
        for i, length in enumerate([6, 7, 8, 9, 10, 11, 12, 15, 20, 30, 9, 14])
    ]
    items += [
        (None, generate_text(10)),
        (20, None),
        (21, " ?! "),
        (22, "Lonely"),
        (23, "ab " * 14),
        items[0],
    ]
    texts = [
        *(generate_text(rng.randint(0, 40)) for _ in range(150)),
        generate_text(20_000),
    ]
    texts += [None, "so lonely!", "lonelyish", "AB " * 30]
    rows = [*enumerate(texts), (0, texts[1]), (None, texts[2]), (3, texts[3])]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        window_words,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, window_words))
        for doc_id, text in rows
    ]
    assert sorted((row[:4] for row in result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_reports_matching_spans_and_drops_contaminated_documents(spark):
    item_words = random_words("item", 30)
    passages = [", ".join(item_words[:12]), " ".join(item_words[20:])]
    rows = [
        (1, f"😀 {passages[0]} und {passages[1]}."),
        (2, " ".join(item_words[:9])),
        (None, None),
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(spark, [(7, " ".join(item_words))])
    (spans,) = (
        find_contamination(docs_df, benchmark_df)
        .filter("n_hit > 0")
        .select("spans")
        .first()
    )
    assert [rows[0][1][start:end] for start, end in spans] == passages
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_tuples(create_documents_df(spark, rows[1:]))


def test_empty_benchmark_yields_no_contamination(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, "two words")]), create_benchmark_df(spark, [])
    )
    assert [row[:5] for row in result_df.collect()] == [(1, 2, 0, [], [])]
