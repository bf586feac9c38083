"""Test helpers for interrupting a job and inspecting its output files."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

_INTERRUPTION_MESSAGE = "stopped by the test"


class SimulatedInterruption(Exception):
    """Raised to simulate a failure that ends a job early."""


@contextmanager
def stopping_at(
    owner: object, name: str, call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after the given call to a function, and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise SimulatedInterruption(_INTERRUPTION_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedInterruption, StreamingQueryException), match=_INTERRUPTION_MESSAGE
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def list_data_files(folder: Path) -> set[Path]:
    """Return the data files under `folder`, failing if there are none. Spark uses new file names on every write."""
    files = set(folder.rglob("part-*"))
    assert files, f"nothing was written to {folder}"
    return files
