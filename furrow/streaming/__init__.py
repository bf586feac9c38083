"""Streaming jobs. Each reads an input table as a file stream and incrementally updates its output tables."""
