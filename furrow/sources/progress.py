"""Progress markers that let a long-running job resume after an interruption."""

import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from furrow.sources.files import to_safe_path_segment, read_text_file, write_text_file

log = logging.getLogger(__name__)


class ProgressTracker:
    """Tracks a job's completed steps and their settings using marker files in `folder`.

    A step completed with different settings is treated as incomplete. To also detect input changes, include an input
    fingerprint in the settings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Mapping[str, object]
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._settings = json.dumps(settings, sort_keys=True, default=str)

    def is_finished(self, step: str) -> bool:
        """Return whether the step's last run completed with the current settings."""
        return read_text_file(self._spark, self._marker(step)) == self._settings

    def run(self, step: str, step_fn: Callable[[], object]) -> None:
        """Run the step unless it is complete. `step_fn` must overwrite any partial output from an interrupted run."""
        if self.is_finished(step):
            log.info("step %s is already finished", step)
            return
        write_text_file(self._spark, self._marker(step), "started")
        step_fn()
        write_text_file(self._spark, self._marker(step), self._settings)
        log.info("step %s finished", step)

    def _marker(self, step: str) -> str:
        return f"{self._folder}/{to_safe_path_segment(step)}"
