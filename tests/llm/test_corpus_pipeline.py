"""End-to-end tests with one case for each of the five pipeline stages. The secret and toxic text are synthetic."""

from tokenizers import Tokenizer

import corpus_pipeline
from furrow.llm.corpus import TABLE_SCHEMAS
from furrow.llm.jobs import tokenizer_path
from tests.comparison import create_df, collect_sorted_tuples
from tests.llm.test_toxicity import generate_post
from tests.llm.texts import replace_random_words, random_words


def write_corpus(spark, folder, **tables):
    for name in ("documents", "labels", "benchmark"):
        create_df(spark, tables.get(name, []), TABLE_SCHEMAS[name]).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    original_words = random_words("original", 200)
    benchmark_text = " ".join(random_words("item", 15))
    texts = {
        doc_id: generate_post(doc_id, doc_id % 4 == 0) for doc_id in range(160)
    } | {
        200: " ".join(original_words),
        201: " ".join(replace_random_words(original_words, 1, 2)),
        202: " ".join(original_words),
        203: f"As they say, {benchmark_text}.",
        204: "Log in with password=hunter2hunter2 today.",
        205: None,
        206: "",
        None: "A text without an id.",
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(160)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows + rows[-4:],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    pieces = (
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"))
        .orderBy("start")
        .collect()
    )

    expected_ids = set(texts)
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(0, 160, 4), [201, 202], [203], []], strict=False
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        expected_ids -= set(dropped_ids)
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {row.doc_id for row in stage_df.collect()} == expected_ids
    assert collect_sorted_tuples(stage_df.filter("doc_id = 204")) == [
        (204, "Log in with [REDACTED] today.", None, "web", 29)
    ]

    tokenizer, texts[204] = (
        Tokenizer.from_file(tokenizer_path()),
        "Log in with [REDACTED] today.",
    )
    for doc_id in expected_ids:
        *token_ids, end_id = (
            token for piece in pieces if piece.doc_id == doc_id for token in piece.ids
        )
        assert (tokenizer.decode(token_ids), end_id) == (texts[doc_id] or "", 0)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
