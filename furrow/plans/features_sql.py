"""DuckDB reference queries for the training table and the minimum-distance rule that several jobs fit on it."""

from itertools import permutations

from furrow.plans.study_sql import STUDY_SQL, format_each
from furrow.settings import MODEL_FEATURES

TRAINING_MATRIX_SQL = f"{STUDY_SQL} SELECT * FROM training"


def _determinant(rows: list[str], columns: list[str]) -> str:
    terms = []
    for permutation in permutations(range(len(rows))):
        inversions = sum(
            a > b for i, a in enumerate(permutation) for b in permutation[i + 1 :]
        )
        factors = " * ".join(
            f"s_{row}_{columns[i]}" for row, i in zip(rows, permutation, strict=True)
        )
        terms.append(f"{'-' if inversions % 2 else '+'} {factors}")
    return f"(0 {' '.join(terms)})"


def classify_by_distance_sql(training_table: str, input_table: str, key: str) -> str:
    """Build a subquery that adds `distance_0`, `distance_1` and `classification` to `input_table`.

    One rule is fitted per `key` on `training_table`. The covariance matrix is inverted using cofactors, so it must be
    non-singular.
    """
    features = list(MODEL_FEATURES)
    pairs = [(a, b) for a in features for b in features]
    covariances = ", ".join(
        f"sum(d_{a} * d_{b}) / (count(*) - 2) AS s_{a}_{b}" for a, b in pairs
    )
    means = ", ".join(
        f"avg({name}) FILTER (target = {c}) AS m{c}_{name}"
        for c in (0, 1)
        for name in features
    )
    inverse = ", ".join(
        f"""{(-1) ** (features.index(a) + features.index(b))}
            * {_determinant([n for n in features if n != a], [n for n in features if n != b])} / determinant AS p_{a}_{b}"""
        for a, b in pairs
    )
    distances = ", ".join(
        " + ".join(f"({a} - m{c}_{a}) * p_{a}_{b} * ({b} - m{c}_{b})" for a, b in pairs)
        + f" AS distance_{c}"
        for c in (0, 1)
    )
    return f"""(
        SELECT r.*, {distances}, (distance_1 < distance_0)::INT AS classification
        FROM {input_table} r LEFT JOIN (
            SELECT *, {_determinant(features, features)} AS determinant, {inverse}
            FROM (SELECT {key}, {means}, {covariances}
                  FROM (SELECT *, {format_each("{0} - avg({0}) OVER class AS d_{0}", features)}
                        FROM {training_table} WINDOW class AS (PARTITION BY {key}, target))
                  GROUP BY {key} HAVING count(DISTINCT target) = 2 AND count(*) >= 3)
        ) USING ({key}))"""
