"""Modelling experiments: temporal transfer, cross-region transfer, compositing methods and random forest size."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from furrow.functions.grid import REGION_CELL_KEY
from furrow.functions.literals import typed_literal, literal_table
from furrow.models.gaussian import Rule, apply_rules, fit_rules, minimum_distance_rule
from furrow.models.learners import Forest
from furrow.models.prediction import accuracy
from furrow.models.training import LabelledRows
from furrow.operators.accuracy import compute_confusion_matrices, with_accuracy_metrics
from furrow.operators.composites import COMPOSITE_METHODS
from furrow.operators.points import sample_image
from furrow.operators.scenes import with_scene_order
from furrow.parallel import map_concurrently, run_concurrently
from furrow.plans.features import training_rows, with_seasonal_features
from furrow.plans.study import Study
from furrow.settings import MAX_CLOUD_PCT, MODEL_FEATURES
from furrow.sources.workspace import stage

MERGED = "merged"
FOREST_SIZES = (50, 250, 350)

_SWEEP_SCHEMA = "n_trees int, n_rows bigint, n_test bigint, train_accuracy double, test_accuracy double"


def temporal_transfer(
    spark: SparkSession, data_dir: str, *, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Evaluate each region's minimum-distance rule on its training season and, without refitting, one year later."""
    study = Study.open(spark, data_dir, max_cloud_pct)
    next_year = study.changed(lambda region: region.years_later(1))
    points, next_year_scenes = run_concurrently(
        spark, lambda: study.labelled_points, lambda: next_year.usable_scenes
    )
    scenes_by_shift = {0: study.usable_scenes, 1: next_year_scenes}
    samples = stage(
        with_seasonal_features(
            points,
            study,
            _union_with_key(scenes_by_shift, "year_shift"),
            ["year_shift"],
        )
    )
    rules = _fit_minimum_distance_rules(samples.filter("year_shift = 0"), ["region"])
    groups = study.regions.table().withColumn(
        "year_shift", explode(lit(list(scenes_by_shift)))
    )
    return _evaluate_rules(samples, ["region"], rules, groups).selectExpr(
        *groups.columns,
        "n_points",
        "n_correct",
        "IF(n_classified > 0, n01 + n11, NULL) AS n_cropland",
        "accuracy",
    )


def cross_region_transfer(
    spark: SparkSession, data_dir: str, *, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Fit a minimum-distance rule per region and a 'merged' rule on all regions, then evaluate each on every region."""
    study = Study.open(spark, data_dir, max_cloud_pct)
    samples = stage(training_rows(study)).withColumnRenamed("region", "tested_on")
    rules = _fit_minimum_distance_rules(
        samples.selectExpr("*", f"explode(array(tested_on, '{MERGED}')) AS trained_on"),
        ["trained_on"],
    )
    trained_on = explode(typed_literal([*study.regions.names, MERGED], "array<string>"))
    groups = study.regions.table().select(
        trained_on.alias("trained_on"), col("region").alias("tested_on")
    )
    scores = _evaluate_rules(
        samples.withColumn("trained_on", trained_on), ["trained_on"], rules, groups
    )
    return scores.select(*groups.columns, "n_points", "n_correct", "accuracy")


def composite_method_comparison(
    spark: SparkSession, data_dir: str, *, max_cloud_pct: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Compare max, mean, median and mosaic composites as features by a minimum-distance rule's training accuracy."""
    study = Study.open(spark, data_dir, max_cloud_pct)
    points = study.labelled_points
    scenes = with_scene_order(study.usable_scenes)
    collection = study.collection(scenes).select(MODEL_FEATURES).under(points)
    collection = collection.staged(["region", "scene_order"])
    images = {
        name: composite(collection, ["region"]).select(
            *REGION_CELL_KEY, *MODEL_FEATURES
        )
        for name, composite in COMPOSITE_METHODS.items()
    }
    samples = stage(
        sample_image(
            points, _union_with_key(images, "method"), MODEL_FEATURES, ["region"]
        )
    )
    groups = study.regions.table().withColumn("method", explode(lit(list(images))))
    scores = _evaluate_rules(
        samples,
        groups.columns,
        _fit_minimum_distance_rules(samples, groups.columns),
        groups,
    )
    return scores.select(*groups.columns, "n_points", "n_correct", "accuracy")


def forest_size_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: Sequence[int] = FOREST_SIZES,
    depth: int = Forest.depth,
    seed: int = 0,
    max_cloud_pct: float = MAX_CLOUD_PCT,
) -> DataFrame:
    """Compare random forests with different tree counts on the same train/test split of all regions' points."""
    labelled = LabelledRows.of(
        training_rows(Study.open(spark, data_dir, max_cloud_pct)), MODEL_FEATURES, seed
    )

    def fit_and_evaluate(n_trees: int) -> dict[str, object]:
        forest = Forest(n_trees, depth, seed=seed).fit(labelled.train)
        return {
            "n_trees": n_trees,
            "n_rows": labelled.n_rows,
            "n_test": labelled.test.n_rows,
            "train_accuracy": accuracy(labelled.train, forest),
            "test_accuracy": accuracy(labelled.test, forest),
        }

    return literal_table(
        spark, map_concurrently(spark, fit_and_evaluate, sizes), _SWEEP_SCHEMA
    )


def _union_with_key(dfs: Mapping[object, DataFrame], key_col: str) -> DataFrame:
    """Union the DataFrames by name, storing each one's mapping key in `key_col`."""
    return reduce(
        DataFrame.unionByName,
        [df.withColumn(key_col, lit(key)) for key, df in dfs.items()],
    )


def _fit_minimum_distance_rules(
    samples: DataFrame, group_cols: Sequence[str]
) -> dict[tuple, Rule]:
    return fit_rules(samples, MODEL_FEATURES, group_cols, minimum_distance_rule)


def _evaluate_rules(
    samples: DataFrame,
    rule_key: Sequence[str],
    rules: Mapping[tuple, Rule],
    groups: DataFrame,
) -> DataFrame:
    """Compute accuracy metrics for each of `groups`. Metrics are null for groups with no rule or no samples."""
    classified = apply_rules(samples, MODEL_FEATURES, rule_key, rules)
    return with_accuracy_metrics(
        compute_confusion_matrices(classified, groups)
    ).withColumnRenamed("n_rows", "n_points")
