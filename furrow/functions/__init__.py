"""Column expressions for grids, spectral indices, formulas, intervals and deterministic sampling."""
