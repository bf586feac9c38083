"""Jobs that train a single classifier on the combined imagery and points of all regions.

`depth` is the maximum tree depth. Random forests and gradient-boosted trees support a depth of up to 30.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from furrow.functions.grid import CELL_KEY
from furrow.functions.literals import literal_table
from furrow.models.learners import Boosting, Cart, Forest, Learner, feature_importances
from furrow.models.prediction import accuracy, classify
from furrow.models.training import LabelledRows
from furrow.operators.accuracy import (
    COUNT_COLUMNS,
    METRIC_COLUMNS,
    compute_confusion_matrices,
    with_accuracy_metrics,
)
from furrow.operators.composites import maximum, mosaic
from furrow.operators.points import sample_image, with_cell
from furrow.operators.prefilters import near_cells
from furrow.parallel import map_concurrently, run_concurrently
from furrow.plans.study import Study, load_labelled_points
from furrow.settings import LAYERS, MAX_CLOUD_PCT, MODEL_FEATURES
from furrow.sources.workspace import stage

TREES = 250

_IMPORTANCE_SCHEMA = (
    "layer string, n_rows bigint, importance double, importance_rank int"
)
_SELECTION_SCHEMA = (
    "n_features int, n_rows bigint, features array<string>, importances array<double>, dropped string, "
    "test_accuracy double"
)


def merged_forest_map(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    depth: int = Forest.depth,
    seed: int = 0,
    max_cloud_pct: float = MAX_CLOUD_PCT,
) -> DataFrame:
    """Map cropland with a single random forest trained on the mosaic of all regions."""
    study = Study.open(spark, data_dir, max_cloud_pct)
    forest = Forest(trees, depth, seed=seed)
    return _classify_image(
        mosaic(study.merged_collection().select(MODEL_FEATURES)), study, forest
    )


def merged_cart_map(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int | None = None,
    seed: int = 0,
    max_cloud_pct: float = MAX_CLOUD_PCT,
) -> DataFrame:
    """Map cropland with a single unpruned decision tree trained on the maximum-value composite of all regions."""
    study = Study.open(spark, data_dir, max_cloud_pct)
    return _classify_image(
        maximum(study.collection().select(MODEL_FEATURES)),
        study,
        Cart(depth, seed=seed),
    )


def merged_boosting_map(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    depth: int = Boosting.depth,
    seed: int = 0,
    max_cloud_pct: float = MAX_CLOUD_PCT,
) -> DataFrame:
    """Map cropland with gradient-boosted trees trained on the maximum-value composite of all regions."""
    study = Study.open(spark, data_dir, max_cloud_pct)
    boosting = Boosting(trees, depth, seed=seed)
    return _classify_image(
        maximum(study.collection().select(MODEL_FEATURES)), study, boosting
    )


def merged_accuracy_report(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    forest_depth: int = Forest.depth,
    boosting_depth: int = Boosting.depth,
    seed: int = 0,
    max_cloud_pct: float = MAX_CLOUD_PCT,
) -> DataFrame:
    """Evaluate the three merged-map models on their train and test splits to detect overfitting.

    `nAP` counts points with actual class A and predicted class P. Returns no rows if the training split lacks a class.
    """
    study = Study.open(spark, data_dir, max_cloud_pct)
    points = _stage_labelled_points(study)
    collection = (
        study.merged_collection()
        .select(MODEL_FEATURES)
        .under(points)
        .staged(["scene_order"])
    )
    images = [mosaic(collection), maximum(collection)]
    mosaic_dataset, max_dataset = map_concurrently(
        spark,
        lambda image: _build_labelled_rows(image, points, MODEL_FEATURES, seed),
        images,
    )
    forest = Forest(trees, forest_depth, seed=seed)
    boosting = Boosting(trees, boosting_depth, seed=seed)
    datasets = {
        forest: mosaic_dataset,
        Cart(seed=seed): max_dataset,
        boosting: max_dataset,
    }

    def fit_and_predict(learner: Learner) -> DataFrame:
        predictions = classify(
            datasets[learner].rows, learner.fit(datasets[learner].train)
        )
        return predictions.selectExpr(
            f"'{learner.name}' AS model", "split AS stage", "target", "classification"
        )

    predictions = reduce(
        DataFrame.unionByName, map_concurrently(spark, fit_and_predict, datasets)
    )
    splits = ("train", "test") if max_dataset.train.has_both_classes else ()
    groups = [
        {"model": learner.name, "stage": split}
        for learner in datasets
        for split in splits
    ]
    report = with_accuracy_metrics(
        compute_confusion_matrices(
            predictions, literal_table(spark, groups, "model string, stage string")
        )
    )
    return report.select(
        "model",
        "stage",
        lit(max_dataset.n_rows).cast("bigint").alias("n_rows"),
        *COUNT_COLUMNS,
        *METRIC_COLUMNS,
    )


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    depth: int = Forest.depth,
    seed: int = 0,
    max_cloud_pct: float = MAX_CLOUD_PCT,
) -> DataFrame:
    """Rank the seven layers of the merged mosaic by random forest feature importance, breaking ties by name."""
    dataset = _sample_labelled_mosaic(Study.open(spark, data_dir, max_cloud_pct), seed)
    model = Forest(trees, depth, seed=seed).fit(dataset.train)
    importances = {} if model is None else feature_importances(model)
    rows = [
        {
            "layer": layer,
            "n_rows": dataset.n_rows,
            "importance": importances[layer],
            "importance_rank": rank,
        }
        for rank, layer in enumerate(
            sorted(importances, key=lambda layer: (-importances[layer], layer)), start=1
        )
    ]
    return literal_table(spark, rows, _IMPORTANCE_SCHEMA)


def backward_feature_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    keep: int = len(MODEL_FEATURES),
    trees: int = TREES,
    depth: int = Forest.depth,
    seed: int = 0,
    max_cloud_pct: float = MAX_CLOUD_PCT,
) -> DataFrame:
    """Select `keep` of the seven layers by recursive feature elimination, using random forest importances.

    Returns one row per fitted forest. Every iteration uses the same points and train/test split. If layers tie for
    lowest importance, the first in alphabetical order is dropped.
    """
    if not 1 <= keep <= len(LAYERS):
        raise ValueError(
            f"between 1 and {len(LAYERS)} features can be kept, got {keep}"
        )
    dataset = _sample_labelled_mosaic(Study.open(spark, data_dir, max_cloud_pct), seed)
    steps = []
    while dataset.train.has_both_classes and len(dataset.features) >= keep:
        model = Forest(trees, depth, seed=seed).fit(dataset.train)
        importances = feature_importances(model)
        least_important = min(importances, key=importances.get)
        steps.append(
            {
                "n_features": len(importances),
                "n_rows": dataset.n_rows,
                "features": list(importances),
                "importances": list(importances.values()),
                "dropped": least_important if len(importances) > keep else None,
                "test_accuracy": accuracy(dataset.test, model),
            }
        )
        dataset = dataset.with_features(
            [layer for layer in importances if layer != least_important]
        )
    return literal_table(spark, steps, _SELECTION_SCHEMA)


def _stage_labelled_points(study: Study) -> DataFrame:
    """Stage the distinct points with a 0/1 target, along with their cell key, regardless of region."""
    return stage(
        with_cell(load_labelled_points(study.archive)).select("id", "target", *CELL_KEY)
    )


def _build_labelled_rows(
    image: DataFrame, points: DataFrame, layers: Sequence[str], seed: int
) -> LabelledRows:
    return LabelledRows.of(sample_image(points, image, layers), layers, seed)


def _sample_labelled_mosaic(study: Study, seed: int) -> LabelledRows:
    """Sample the merged mosaic at the labelled points, using all layers as features in alphabetical order."""
    points = _stage_labelled_points(study)
    return _build_labelled_rows(
        mosaic(study.merged_collection().under(points)), points, sorted(LAYERS), seed
    )


def _classify_image(image: DataFrame, study: Study, learner: Learner) -> DataFrame:
    """Fit on the training split of the points sampled from the image, then classify each cell that has all features."""
    complete_cells = image.dropna(subset=MODEL_FEATURES)
    cells, points = run_concurrently(
        study.spark,
        lambda: stage(complete_cells),
        lambda: _stage_labelled_points(study),
    )
    return classify(
        cells,
        learner.fit(
            _build_labelled_rows(
                near_cells(cells, points), points, MODEL_FEATURES, learner.seed
            ).train
        ),
    )
