"""Tests for sampling and splits: exact sizes, uniform selection and independence from row order."""

import logging
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from furrow.operators.sampling import sample_per_stratum
from furrow.plans.landcover import landcover_sample_export, stratified_cover_sample
from furrow.plans.points import sample_by_class, train_test_split
from tests.comparison import run_sql, collect_sorted_tuples
from tests.made_up import generate_edge_case_tables, write_input_tables


def query_row_set(sql, input_dir):
    return {tuple(row.values()) for row in run_sql(sql, input_dir).to_pylist()}


def test_larger_sample_contains_smaller_sample_regardless_of_partitioning(spark):
    df = spark.range(9000).selectExpr("id", "IF(id < 5, 'rare', 'common') AS kind")
    small_sample = set(
        collect_sorted_tuples(sample_per_stratum(df, ["kind"], ["id"], 50))
    )
    large_sample = set(
        collect_sorted_tuples(
            sample_per_stratum(df.repartition(17), ["kind"], ["id"], 3000)
        )
    )
    assert Counter(kind for _, kind in large_sample) == {"common": 3000, "rare": 5}
    assert len(small_sample) == 55 and small_sample < large_sample
    assert small_sample == set(
        collect_sorted_tuples(
            sample_per_stratum(df.repartition(1), ["kind"], ["id"], 50)
        )
    )
    assert small_sample != set(
        collect_sorted_tuples(sample_per_stratum(df, ["kind"], ["id"], 50, seed=1))
    )
    assert np.mean([row_id < 4500 for row_id, _ in large_sample]) == pytest.approx(
        0.5, abs=0.03
    )


def test_balanced_sample_returns_distinct_unmodified_points(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "furrow"):
        sample = collect_sorted_tuples(sample_by_class(spark, data_dir))
    assert Counter(row[3] for row in set(sample)) == {0: 200, 1: 200}
    assert set(sample) < query_row_set("SELECT * FROM label_points", data_dir)
    assert "400 points" in caplog.text


@pytest.mark.parametrize(
    "job", [sample_by_class, stratified_cover_sample, landcover_sample_export]
)
def test_samples_ignore_row_order_and_duplicates(spark, awkward_dir, tmp_path, job):
    tables = generate_edge_case_tables()
    for name in ("label_points", "cover_yearly", "cover_scenes"):
        tables[name] = list(dict.fromkeys(tables[name]))
        random.Random(11).shuffle(tables[name])
    expected, actual = (
        job(spark, input_dir, size=2)
        for input_dir in (awkward_dir, write_input_tables(tmp_path, tables))
    )
    assert collect_sorted_tuples(expected) == collect_sorted_tuples(actual) != []


def test_yearly_cover_is_sampled_uniformly_within_each_stratum(spark, data_dir):
    candidates = defaultdict(set)
    sampled = defaultdict(list)
    for day, cx, cy, code in query_row_set(
        "SELECT * FROM cover_yearly WHERE lc_type1 IS NOT NULL", data_dir
    ):
        candidates[day, code].add((cx, cy))
    for day, cx, cy, code, latitude, longitude in stratified_cover_sample(
        spark, data_dir
    ).collect():
        assert (latitude, longitude) == ((cy + 0.5) / 200, (cx + 0.5) / 200)
        sampled[day, code].append((cx, cy))
    assert sampled.keys() == candidates.keys()
    for stratum, cells in candidates.items():
        assert (
            len(sampled[stratum])
            == len(cells.intersection(sampled[stratum]))
            == min(1000, len(cells))
        )
        western_cells = set(sorted(cells)[: len(cells) // 2])
        western_fraction = np.mean([cell in western_cells for cell in sampled[stratum]])
        assert western_fraction == pytest.approx(
            len(western_cells) / len(cells), abs=0.08
        )


def test_failed_export_logs_destination_path(spark, awkward_dir, tmp_path, caplog):
    (tmp_path / "samples").write_text("a file where the folder should be")
    with pytest.raises(Py4JJavaError):
        landcover_sample_export(spark, awkward_dir, str(tmp_path))
    assert f"export of west to {tmp_path}/samples/west failed" in caplog.text
    assert f"export of north to {tmp_path}/samples/north failed" in caplog.text


def test_train_test_split_is_uniform_within_each_class(spark, data_dir):
    points = train_test_split(spark, data_dir).toPandas()
    assert sorted(points.id) == sorted(
        point_id
        for (point_id,) in query_row_set("SELECT id FROM label_points", data_dir)
    )
    assert ((points.random < 0.8) == (points.split == "train")).all()
    for draws in [
        points.random,
        *(group.random for _, group in points.groupby("target", dropna=False)),
    ]:
        assert np.abs(
            np.sort(draws) - np.linspace(0, 1, len(draws))
        ).max() <= 2.5 / math.sqrt(len(draws))
