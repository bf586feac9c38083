"""End-to-end pipelines that run from labels to a submission as a single job."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from furrow.models.learners import (
    ALL_LEARNERS,
    Cart,
    Forest,
    Learner,
    MinimumDistance,
    NaiveBayes,
)
from furrow.models.selection import compare_learners
from furrow.models.store import ModelStore
from furrow.models.training import LabelledRows
from furrow.operators.points import merge_points, filter_valid_targets
from furrow.plans.features import with_seasonal_features
from furrow.plans.landcover import cover_sample_path, export_cover_samples
from furrow.plans.points import (
    read_training_points,
    training_points_build,
    write_training_points,
)
from furrow.plans.regional_models import (
    predict_submission,
    predictions_table,
    train_region_models,
    write_submission,
)
from furrow.plans.study import IMAGERY_TABLES, Study, load_request_points
from furrow.settings import (
    COVER_SAMPLE_METRES,
    COVER_SAMPLE_SIZE,
    LAYERS,
    MAX_CLOUD_PCT,
    MODEL_FEATURES,
)
from furrow.sources.point_files import COVER_SAMPLES, read_points
from furrow.sources.tables import store
from furrow.sources.workspace import resolve_output_folder

QUICK_LEARNERS = (Cart(), Forest(trees=100), MinimumDistance(), NaiveBayes())
_INPUT_TABLES = (
    *IMAGERY_TABLES,
    "cover_yearly",
    "cover_scenes",
    "label_points",
    "request_points",
)


def full_mapping_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sample_size: int = COVER_SAMPLE_SIZE,
    learners: Sequence[Learner] = ALL_LEARNERS,
    max_cloud_pct: float = MAX_CLOUD_PCT,
    seed: int = 0,
) -> DataFrame:
    """Sample additional labels, merge them with the labelled points, select and save each region's model, and predict.

    Each stage reads the previous stage's output from `out_dir`: `samples`, then `training_points` and
    `class_balance`, then `models` and `model_scores`, then `submission` and `predictions`. A rerun with the same
    folder, settings and input skips completed stages. Returns one row per request point.
    """
    study = Study.open(spark, data_dir, max_cloud_pct)
    folder = resolve_output_folder(spark, out_dir)
    model_store = ModelStore(spark, f"{folder}/models")

    def merge_training_points() -> None:
        samples = [
            read_points(spark, cover_sample_path(folder, name), COVER_SAMPLES)
            for name in study.regions.names
        ]
        write_training_points(
            reduce(merge_points, samples, study.archive.table("label_points")), folder
        )

    def select_best_models() -> None:
        points = study.place(
            filter_valid_targets(read_training_points(spark, folder)).distinct()
        )
        dataset = LabelledRows.of(
            with_seasonal_features(points, study), MODEL_FEATURES, seed
        )
        scores, best_models = compare_learners(dataset, study.regions.names, learners)
        store(scores, f"{folder}/model_scores")
        model_store.save(best_models)

    settings = {"sample_size": sample_size, "learners": learners, "seed": seed}
    progress = study.progress(
        f"{folder}/mapping_run.progress", _INPUT_TABLES, **settings
    )
    sizes = dict.fromkeys(study.regions.names, sample_size)
    progress.run(
        "samples",
        lambda: export_cover_samples(study, folder, sizes, COVER_SAMPLE_METRES, seed),
    )
    progress.run("training points", merge_training_points)
    progress.run("models", select_best_models)
    progress.run(
        "submission",
        lambda: write_submission(
            study, load_request_points(study.archive), model_store, folder
        ),
    )
    return predictions_table(model_store, folder).read().drop("lat", "lon")


def merged_points_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    requests_csv: str | None = None,
    features: Sequence[str] = LAYERS,
    composite: str = "median",
    learners: Sequence[Learner] = QUICK_LEARNERS,
    seed: int = 0,
) -> DataFrame:
    """Train on a CSV of the surveyed points and all previous exports, then predict using the same composite type.

    Chains `training_points_build`, `train_region_models` and `predict_submission` through their files in
    `out_dir`. The train/test split is by id, so all points from one export fall in the same split. Returns one row
    per request point, with its features and its region's model.
    """
    folder = resolve_output_folder(spark, out_dir)
    model_dir = f"{folder}/models"
    options = {"features": features, "composite": composite, "learners": learners}
    training_points_build(spark, data_dir, folder)
    scores = train_region_models(
        spark,
        data_dir,
        model_dir,
        points_csv=f"{folder}/training_points",
        seed=seed,
        **options,
    )
    store(scores, f"{folder}/model_scores")
    predict_submission(
        spark,
        data_dir,
        folder,
        model_dir=model_dir,
        requests_csv=requests_csv,
        from_composite=True,
    )
    return (
        predictions_table(ModelStore(spark, model_dir), folder)
        .read()
        .drop("lat", "lon")
    )
