"""Binary confusion matrices and the accuracy metrics derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_position, col, desc_nulls_last, expr, row_number

from furrow.functions.literals import typed_literal

CLASSES = (0, 1)
_COUNT_NAMES = {
    (actual, predicted): f"n{actual}{predicted}"
    for actual in CLASSES
    for predicted in CLASSES
}
COUNT_COLUMNS = tuple(_COUNT_NAMES.values())
METRIC_COLUMNS = (
    "accuracy",
    "kappa",
    "producers_0",
    "producers_1",
    "consumers_0",
    "consumers_1",
)


def compute_confusion_matrices(
    df: DataFrame,
    groups: DataFrame,
    label_col: str = "target",
    prediction_col: str = "classification",
) -> DataFrame:
    """Return one confusion matrix per row of `groups`, where `nAP` counts rows of actual class A predicted as P.

    Rows without a prediction count only towards `n_rows`. Empty groups get zero counts.
    """
    counts = [
        f"count_if({label_col} = {a} AND {prediction_col} = {p}) AS {name}"
        for (a, p), name in _COUNT_NAMES.items()
    ]
    matrices = df.groupBy(*groups.columns).agg(
        *map(expr, ["count(*) AS n_rows", *counts])
    )
    return groups.join(matrices, groups.columns, "left").fillna(
        0, ["n_rows", *COUNT_COLUMNS]
    )


def unpivot_confusion_matrices(matrices: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot each confusion matrix into four rows with `actual`, `predicted` and `n_points`."""
    entries = ", ".join(
        f"{actual}, {predicted}, {name}"
        for (actual, predicted), name in _COUNT_NAMES.items()
    )
    return matrices.selectExpr(
        *by, f"stack({len(COUNT_COLUMNS)}, {entries}) AS (actual, predicted, n_points)"
    )


def with_accuracy_metrics(matrices: DataFrame) -> DataFrame:
    """Add `n_classified`, `n_correct`, overall accuracy, kappa, and producer's and consumer's accuracy per class.

    Producer's accuracy is recall and consumer's accuracy is precision. Metrics with a zero denominator are null,
    as is `n_correct` when no rows were classified.
    """
    total = "(n00 + n01 + n10 + n11)"
    correct = "(n00 + n11)"
    # Binary form of Cohen's kappa, computed in doubles so that products of large counts cannot overflow.
    kappa = """try_divide(2 * (double(n00) * n11 - double(n01) * n10),
                          double(n00 + n01) * (n01 + n11) + double(n10 + n11) * (n00 + n10))"""
    return matrices.selectExpr(
        "*",
        f"{total} AS n_classified",
        f"IF({total} > 0, {correct}, NULL) AS n_correct",
        f"try_divide({correct}, {total}) AS accuracy",
        f"{kappa} AS kappa",
        *(f"try_divide(n{c}{c}, n{c}0 + n{c}1) AS producers_{c}" for c in CLASSES),
        *(f"try_divide(n{c}{c}, n0{c} + n1{c}) AS consumers_{c}" for c in CLASSES),
    )


def with_best_flag(
    scores: DataFrame, by: str, name_col: str, tie_break_order: Sequence[str]
) -> DataFrame:
    """Add `is_best` to flag each group's highest accuracy above 0. Ties go to the first name in `tie_break_order`."""
    tie_breaker = array_position(
        typed_literal(list(tie_break_order), "array<string>"), col(name_col)
    )
    rank = row_number().over(
        Window.partitionBy(by).orderBy(desc_nulls_last("accuracy"), tie_breaker)
    )
    return scores.withColumn(
        "is_best", (rank == 1) & expr("coalesce(accuracy > 0, false)")
    )
