"""Tests that concurrent steps sharing a Spark session do not interfere with each other."""

import threading
import time

from furrow.parallel import map_concurrently, run_concurrently, locked_cached_property
from furrow.sources.workspace import staged_result

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TIMEOUT_SECONDS = 120


def test_locked_cached_property_is_computed_once_per_instance(spark):
    class SlowResource:
        @locked_cached_property
        def value(self):
            time.sleep(0.2)
            return object()

    assert (
        len(
            set(
                map_concurrently(
                    spark,
                    lambda resource: resource.value,
                    [SlowResource(), SlowResource()] * 3,
                )
            )
        )
        == 2
    )


def test_shuffle_cleanup_conf_is_restored_only_after_last_concurrent_job(spark):
    first_started, second_started, first_finished = (
        threading.Event() for _ in range(3)
    )
    initial_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    observed_values = []

    @staged_result
    def job(df, started_event, resume_event):
        started_event.set()
        assert resume_event.wait(TIMEOUT_SECONDS)
        observed_values.append(spark.conf.get(SHUFFLE_CLEANUP_CONF))
        return df

    def run_first_job():
        job(spark.range(1), first_started, second_started)
        first_finished.set()

    def run_second_job():
        assert first_started.wait(TIMEOUT_SECONDS)
        job(spark.range(1), second_started, first_finished)

    run_concurrently(spark, run_first_job, run_second_job)
    assert [initial_value, *observed_values, spark.conf.get(SHUFFLE_CLEANUP_CONF)] == [
        "false",
        "true",
        "true",
        "false",
    ]
