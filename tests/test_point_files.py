"""Tests for reading and writing point CSV files. The malformed lines are synthetic test data."""

import logging
import math

from furrow.plans.points import points_csv_ingest, training_points_build
from tests.comparison import collect_sorted_tuples

LINE_PARSING_CASES = {
    "a,1.5,-2,1": ("ok", "a", 1.5, -2.0, 1),
    ", +.5e1 ,\t180.,0.0\r": ("ok", "", 5.0, 180.0, 0),
    ' "a" ,0,0,1E0': ("ok", ' "a" ', 0.0, 0.0, 1),
    "": "bad_fields",
    "a,1,2,1,": "bad_fields",
    '"a,b",1,2,1': "bad_fields",
    "ID,Lat,Lon,Target": "bad_number",
    "a,NaN,2,1": "bad_number",
    "a,Infinity,2,7": "bad_number",
    "a,1f,2,1": "bad_number",
    "a,1.2.3,2,1": "bad_number",
    "a,.,2,1": "bad_number",
    "a,1e,2,1": "bad_number",
    "a,１,2,1": "bad_number",
    "a,1,2,1\n": "bad_number",
    f"a,{'9' * 200_000}!,2,1": "bad_number",
    "a,90.01,2,1": "bad_value",
    "a,1,1e400,1": "bad_value",
    "a,1,2,0.5": "bad_value",
    "a,1,2,1e30": "bad_value",
}


def test_ingest_writes_valid_points_and_quarantines_invalid_lines(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "in.csv").write_text("ID,Lat,Lon,Target\na,1,2,1\nb,north,2,1\n")
    for _ in range(2):
        points_csv_ingest(
            spark, awkward_dir, str(tmp_path), points_csv=str(tmp_path / "in.csv")
        )
    points, quarantine = (
        spark.read.parquet(str(tmp_path / name)) for name in ("points", "quarantine")
    )
    assert collect_sorted_tuples(points.select("id", "lat", "lon", "target")) == [
        ("a", 1.0, 2.0, 1)
    ]
    assert collect_sorted_tuples(quarantine.select("line_no", "line", "status")) == [
        (3, "b,north,2,1", "bad_number")
    ]


def test_training_points_build_writes_csv_header_and_class_balance_report(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "furrow"):
        training_points_build(spark, awkward_dir, str(tmp_path))
    assert {file.read_text().splitlines()[0] for file in tmp_path.rglob("*.csv")} == {
        "ID,Lat,Lon,Target"
    }
    class_balance = spark.read.parquet(str(tmp_path / "class_balance"))
    assert collect_sorted_tuples(class_balance.select("target", "is_unbalanced")) == [
        (0, True),
        (1, True),
        (9, True),
    ]
    assert "target 9" in caplog.text and "unbalanced" in caplog.text
