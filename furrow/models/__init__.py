"""Train, compare, persist and apply binary classifiers of cropland (1) versus other land (0)."""
