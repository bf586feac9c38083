"""Tests for the conditional random field (CRF) against brute force, and for toxicity scores on held-out documents.

The toxic terms in these tests are invented words.
"""

import itertools
import random
import zlib

import numpy as np
import pytest

from furrow.llm.crf import TokenSequences, Crf, forward_backward
from furrow.llm.jobs import toxicity_scores
from furrow.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.comparison import create_df, collect_sorted_tuples
from tests.llm.texts import create_documents_df, random_words, with_clashing_columns

VOCABULARY = random_words("vocabulary", 300)


def create_labels_df(spark, rows):
    return with_clashing_columns(create_df(spark, rows, "doc_id long, toxic int"))


def generate_post(seed, is_toxic):
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=rng.randint(5, 120))
    for _ in range(3 * is_toxic):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["zorp", "grubnik" + rng.choice(["s", "ish", "er"])]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, generate_post(doc_id, doc_id % 4 == 0)) for doc_id in range(240)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(242)]
    edge_case_rows = [(240, None), (241, ""), (None, "zorp"), rows[0]]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (3, 7)]
    return train_toxicity_model(
        create_documents_df(spark, rows + edge_case_rows),
        create_labels_df(spark, labels + edge_case_labels),
    )


@pytest.mark.parametrize("cohesion", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(cohesion):
    scores = np.random.default_rng(0).normal(0, 2, 11)
    has_previous = ~np.isin(np.arange(11), [0, 4, 5])
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=11)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    weights = np.exp(tag_sequences @ scores + cohesion * pairs.sum(axis=1))
    posterior = forward_backward(scores, cohesion, has_previous)
    assert posterior.inside == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.both_inside == pytest.approx(weights @ pairs / weights.sum())
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_inference_is_numerically_stable_on_long_sequence_with_extreme_scores():
    scores = np.repeat([-500.0, 500.0], 200_000)
    assert (
        forward_backward(scores, 8.0, np.arange(len(scores)) > 0)
        .inside.round(3)
        .tolist()
        == (scores > 0).tolist()
    )


def test_crf_learns_to_tag_tokens_from_context():
    # Token 2 is inside a span only when both of its neighbours are token 1.
    token_ids = np.tile([0, 1, 2, 1, 0, 2, 0], 50)
    tags = np.tile([0, 1, 1, 1, 0, 0, 0], 50) == 1
    sequences = TokenSequences(
        token_ids, np.arange(len(token_ids)) > 0, np.arange(3), np.arange(3)
    )
    assert ((Crf.fit(sequences, tags, 3).marginals(sequences) > 0.5) == tags).all()


def test_drops_only_toxic_held_out_posts(spark, model):
    rows = [(doc_id, generate_post(doc_id, doc_id % 2)) for doc_id in range(1000, 1100)]
    assert collect_sorted_tuples(
        drop_toxic(create_documents_df(spark, rows), model)
    ) == collect_sorted_tuples(create_documents_df(spark, rows[::2]))


def test_spans_cover_toxic_terms_including_unseen_variants(spark, model):
    text = (
        f"é😀 {VOCABULARY[0]} “ZORP”, {VOCABULARY[1]} grubnikest! {VOCABULARY[2]} zorp"
    )
    (row,) = score_toxicity(create_documents_df(spark, [(1, text)]), model).collect()
    assert row.score > 0.5 and [text[start:end] for start, end in row.spans] == [
        "ZORP",
        "grubnikest",
        "zorp",
    ]


def test_edge_case_texts_score_low_regardless_of_doc_id(spark, model):
    rows = [(1, None), (1, ""), (None, " ?! "), (2, " ".join(VOCABULARY * 500))]
    scores = [
        row.score
        for row in score_toxicity(create_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert len(set(scores[:3])) == 1 and all(0 <= score < 0.5 for score in scores)


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(1, 0)]])
def test_keeps_all_documents_when_training_labels_lack_a_class(spark, marks):
    docs = create_documents_df(spark, [(1, "zorp"), (2, "")])
    assert (
        drop_toxic(
            docs, train_toxicity_model(docs, create_labels_df(spark, marks))
        ).count()
        == 2
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = toxicity_scores(spark, data_dir).toPandas().sort_values("doc_id")
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(labels.toPandas())
    assert (held_out.predicted == held_out.toxic).groupby(
        held_out.toxic
    ).mean().min() >= 0.8

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_labels = labels.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert list(
        toxicity_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id").score
    ) == list(scored.score)
