"""Score documents for toxicity and locate toxic spans with a conditional random field (CRF).

A single task fits the model on a bounded sample of the labelled documents. Scoring needs no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, length, lit, xxhash64

from furrow.llm.batches import apply_text_udf, release_memory
from furrow.llm.toxicity_model import MODEL_SCHEMA, PREDICTION_TYPE, ToxicityModel

TOXICITY_THRESHOLD = 0.5
# Maximum number of documents and characters per class in the training sample.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARACTERS = 2_000_000

# Documents longer than this fraction of the per-class character budget are sampled last.
_MAX_DOCUMENT_FRACTION = 0.01


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_characters: int = SAMPLE_CHARACTERS,
) -> ToxicityModel:
    """Fit a model on the documents (`doc_id`, `text`) that `labels` (`doc_id`, `toxic`) marks as 0 or 1.

    Documents are sampled by id hash and never truncated; very long ones have the lowest priority. Label rows with a
    null are ignored, conflicting labels resolve to toxic, and identical texts are deduplicated. If either class has
    no examples, the model gives every text the same low score.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    id_hash = xxhash64("doc_id")
    non_toxic, toxic = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(id_hash)
        .limit(sample_documents)
        for label in (0, 1)
    )
    class_window = Window.partitionBy("toxic").orderBy(
        length("text") > _MAX_DOCUMENT_FRACTION * sample_characters, "draw", "text"
    )
    sample = (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(non_toxic.unionByName(toxic)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min(id_hash).alias("draw"))
        .withColumn("characters", F.sum(length("text")).over(class_window))
        .filter(col("characters") <= sample_characters)
    )
    n_toxic, n_labelled = valid_labels.selectExpr(
        "count_if(toxic = 1)", "count(*)"
    ).first()

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("draw", "ascending"), ("text", "ascending")])
        texts = examples["text"].combine_chunks()
        is_toxic = examples["toxic"].to_numpy() == 1
        model = ToxicityModel.fit(texts, is_toxic, n_toxic / n_labelled)
        release_memory()
        return model.as_table()

    model_rows = (
        sample.groupBy(lit("sample").alias("sample"))
        .applyInArrow(fit, MODEL_SCHEMA)
        .collect()
    )
    return (
        ToxicityModel.from_row(*model_rows[0])
        if model_rows
        else ToxicityModel.untrained()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and the toxic `spans` in code points for each row of `docs`.

    The score depends only on the text, which is never truncated, so identical texts get identical scores. Null texts
    are scored as empty strings. Null and duplicate ids are passed through. Extra columns are ignored, and empty input
    returns an empty result.
    """
    return docs.select("doc_id", _prediction_column(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`, preserving all columns."""
    return docs.filter(_prediction_column(model)["score"] < threshold)


def _prediction_column(model: ToxicityModel) -> Column:
    """Build a column that applies the model to `text`.

    The model is serialised in the UDF closure. It is small, with at most one feature per byte of its training sample.
    """
    return apply_text_udf(model.verdicts, "text", PREDICTION_TYPE)
