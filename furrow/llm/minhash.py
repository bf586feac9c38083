"""MinHash LSH banding: similar sets share at least one band key with high probability."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from furrow.llm.batches import counts_to_offsets
from furrow.llm.words import mix64


@dataclass(frozen=True)
class LshBanding:
    """Layout of a MinHash signature: `bands` bands of `rows` hash values each."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """Return the most selective banding within `max_hashes` that achieves `recall` at similarity `threshold`."""
        if not 0 < recall < 1:
            raise ValueError(f"the recall must lie between 0 and 1, got {recall}")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def collision_chance(self, jaccard: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity share a band key."""
        return 1 - math.pow(1 - jaccard**self.rows, self.bands)

    def keys(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one key per band for each list of element hashes, plus the key offsets. Empty lists get no keys."""
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]
        hashes32 = hashes.astype(np.uint32)
        multipliers = mix64(np.arange(self.bands * self.rows)).astype(
            np.uint32
        ) | np.uint32(1)
        keys = np.zeros((self.bands, len(starts)), np.int64)
        for hash_index, multiplier in enumerate(multipliers):
            band = hash_index // self.rows
            keys[band] = mix64(
                keys[band] + np.minimum.reduceat(hashes32 * multiplier, starts),
                hash_index,
            )
        return keys.T.ravel(), counts_to_offsets(is_nonempty * self.bands)
