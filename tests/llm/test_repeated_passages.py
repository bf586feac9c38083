"""Tests for paragraph MinHash and repeated passage removal."""

import numpy as np
import pytest

from furrow.llm.batches import counts_to_offsets
from furrow.llm.minhash import LshBanding
from furrow.llm.repeated_passages import (
    PassageDedupConfig,
    paragraph_groups,
    remove_repeated_passages,
)
from furrow.llm.words import mix64
from tests.comparison import collect_sorted_tuples
from tests.llm.texts import (
    connected_components,
    create_documents_df,
    replace_random_words,
    random_words,
    shingles,
)


def make_line(seed, n_words):
    return " ".join(random_words(seed, n_words))


@pytest.mark.parametrize(("common", "own"), [(60, 10), (40, 20), (10, 35)])
def test_lsh_collision_rate_matches_expected_probability(common, own):
    banding = PassageDedupConfig().banding
    n_pairs = 4000
    elements = mix64(np.arange(n_pairs * 80)).reshape(n_pairs, 80)
    sides = elements[:, : common + own], elements[:, own:]
    left, right = (
        banding.keys(side.ravel(), counts_to_offsets([common + own] * n_pairs))[0]
        for side in sides
    )
    collision_rate = (left == right).reshape(n_pairs, -1).any(axis=1).mean()
    assert collision_rate == pytest.approx(
        banding.collision_chance(common / 80), abs=0.02
    )


def test_lsh_tuning_meets_target_recall_or_raises():
    assert LshBanding.tuned(0.75, 0.995, 96).collision_chance(0.75) >= 0.995
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.tuned(0.1, 0.999, 8)


def test_paragraph_components_match_brute_force(spark):
    lines = [
        " ".join(replace_random_words(random_words(seed % 9, 90), seed, seed % 4))
        for seed in range(120)
    ]
    docs = create_documents_df(
        spark,
        [
            (doc_id, "\n".join(lines[3 * doc_id : 3 * doc_id + 3]))
            for doc_id in range(40)
        ],
    )
    groups = paragraph_groups(docs).selectExpr(
        "3 * place.doc_rank + place.line", "3 * first.doc_rank + first.line"
    )
    assert collect_sorted_tuples(groups) == list(
        enumerate(connected_components(list(map(shingles, lines))))
    )


@pytest.fixture(scope="module")
def cut(spark):
    passage = make_line("passage", 60)
    verse = "\n".join(make_line(f"verse {i}", 9) for i in range(6))
    texts = {
        0: f"{make_line(0, 20)}\n{passage}\n{verse}\nAll rights reserved.\n{make_line(9, 20)} {make_line('inner', 50)} {make_line(8, 80)}",
        1: f"{make_line(1, 20)}\n{passage}\n\n{make_line(11, 20)}",
        2: f"{make_line(2, 20)}\n{' '.join([*passage.split()[:30], 'changed', *passage.split()[31:]])}",
        3: f"{verse}\n{make_line(3, 20)}",
        4: f" {make_line(4, 70)}\r\nAll rights reserved.\n",
        5: f"{make_line(5, 40_000)} {make_line('inner', 50)} {make_line(55, 100)}",
        6: f"{make_line(6, 45)}\n{make_line(66, 5)}\n{make_line(6, 45)}",
        7: None,
        8: "",
        None: passage,
    }
    rows = remove_repeated_passages(
        create_documents_df(spark, [*texts.items(), (0, texts[0]), (1, texts[1])])
    ).collect()
    assert len(rows) == len(texts) + 2 and len(
        {(row.doc_id, row.text) for row in rows}
    ) == len(texts)
    return texts, {row.doc_id: row for row in rows}


def test_preserves_first_occurrences_short_boilerplate_and_empty_texts(cut):
    texts, rows = cut
    for doc_id in (0, 4, 7, 8):
        assert (
            rows[doc_id].text,
            rows[doc_id].n_removed_words,
            rows[doc_id].removed,
        ) == (texts[doc_id], 0, [])


def test_removes_exact_near_and_multiline_duplicates(cut):
    texts, rows = cut
    assert rows[1].text == f"{make_line(1, 20)}\n{make_line(11, 20)}" and rows[1][
        2:4
    ] == (100, 60)
    assert [texts[1][start:end] for start, end in rows[1].removed] == [
        make_line("passage", 60)
    ]
    assert (rows[2].text, rows[3].text, rows[None].text) == (
        make_line(2, 20),
        make_line(3, 20),
        "",
    )
    assert rows[6].text == f"{make_line(6, 45)}\n{make_line(66, 5)}"


def test_removes_duplicate_passage_inside_long_paragraph(cut):
    texts, rows = cut
    ((start, end),) = rows[5].removed
    assert (
        texts[5][start:end] in make_line("inner", 50) and rows[5].n_removed_words >= 40
    )


def test_fully_removes_duplicates_at_or_above_min_length(spark):
    lengths = range(38, 71)
    originals = [
        (n, f"{make_line(f'a{n}', 90)} {make_line(n, n)} {make_line(f'b{n}', 90)}")
        for n in lengths
    ]
    duplicates = [
        (
            100 + n,
            f"{make_line(f'c{n}', 90)} {make_line(n, n)} {make_line(f'd{n}', 90)}",
        )
        for n in lengths
    ]
    expected = {doc_id: (text, 0) for doc_id, text in originals + duplicates}
    expected |= {
        100 + n: (f"{make_line(f'c{n}', 90)} {make_line(f'd{n}', 90)}", n)
        for n in lengths
        if n >= 40
    }
    rows = remove_repeated_passages(
        create_documents_df(spark, originals + duplicates)
    ).collect()
    assert {row.doc_id: (row.text, row.n_removed_words) for row in rows} == expected


def test_removes_duplicate_within_document_unless_it_overlaps_first_occurrence(spark):
    prefix = f"{make_line(1, 30)} {make_line('twice', 55)} {make_line(2, 30)}"
    # Synthetic low-quality text: a short phrase repeated many times.
    long_run, short_run = (
        " ".join([make_line(seed, 4)] * n_repeats)
        for seed, n_repeats in [("long", 500), ("short", 19)]
    )
    texts = [
        (0, f"{prefix} {make_line('twice', 55)} {make_line(3, 30)}"),
        (1, long_run),
        (2, short_run),
    ]
    result_df = remove_repeated_passages(create_documents_df(spark, texts * 2)).select(
        "doc_id", "text", "n_removed_words"
    )
    expected = [
        (0, f"{prefix} {make_line(3, 30)}", 55),
        (1, " ".join(long_run.split()[:40]), 1960),
        (2, short_run, 0),
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected * 2)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
