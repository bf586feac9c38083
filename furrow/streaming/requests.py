"""Streaming inference for point requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from furrow.functions.grid import REGION_CELL_KEY
from furrow.models.learners import MinimumDistance
from furrow.models.prediction import classify_by_region
from furrow.models.selection import fit_regions
from furrow.models.store import ModelStore
from furrow.models.training import LabelledRows
from furrow.operators.points import sample_image
from furrow.operators.prefilters import near_cells
from furrow.operators.skew import skew_join
from furrow.plans.features import seasonal_features
from furrow.plans.study import Study
from furrow.settings import MODEL_FEATURES
from furrow.sources.schemas import double_columns_ddl
from furrow.sources.tables import Table, store
from furrow.sources.workspace import resolve_output_folder, stage
from furrow.streaming.batches import (
    FILES_PER_BATCH,
    DeduplicatedTable,
    process_available,
)

_FEATURE_SCHEMA = (
    f"region string, gx bigint, gy bigint, {double_columns_ddl(MODEL_FEATURES)}"
)
_PREDICTION_SCHEMA = "id string, request_ts timestamp_ntz, region string, prediction int, request_day date"


def stream_point_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Write one prediction per request ID to the `answers` table.

    The first call saves seasonal features and a minimum-distance model for each region. Later calls with the same
    `out_dir` reuse them and process only new files. The prediction is null for any request that has no matching
    region, model or features.
    """
    study = Study.open(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    features_table = Table(
        spark, f"{output_folder}/serving_features", _FEATURE_SCHEMA, ["region"]
    )
    model_store = ModelStore(spark, f"{output_folder}/serving_models")
    predictions_table = DeduplicatedTable(
        spark, f"{output_folder}/answers", _PREDICTION_SCHEMA, ["id"], "request_day"
    )

    def prepare_features_and_models() -> None:
        features_df = store(
            seasonal_features(study), features_table.path, features_table.partition_by
        )
        training_data = LabelledRows.of(
            sample_image(
                study.labelled_points, features_df, MODEL_FEATURES, ["region"]
            ),
            MODEL_FEATURES,
        )
        model_store.save(
            fit_regions(
                training_data, dict.fromkeys(study.regions.names, MinimumDistance())
            )
        )

    study.progress(f"{output_folder}/answers.progress").run(
        "features and models", prepare_features_and_models
    )
    models = {entry.region: entry.model for entry in model_store.load()}
    regions = study.regions.indexed()

    def predict_batch(requests_df: DataFrame, batch_id: int) -> None:
        points_df = regions.place(requests_df.distinct())
        point_features_df = stage(
            skew_join(
                points_df,
                near_cells(features_table.read(), points_df, ["region"]),
                REGION_CELL_KEY,
                "left",
            )
        )
        predictions_df = classify_by_region(
            point_features_df, models
        ).withColumnRenamed("classification", "prediction")
        predictions_table.add(
            predictions_df.withColumn("request_day", to_date("request_ts")), batch_id
        )

    process_available(
        study.archive.stream("request_points", files_per_batch),
        predict_batch,
        f"{output_folder}/answers.checkpoint",
    )
    return predictions_table.read().drop("request_day")
