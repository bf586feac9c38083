"""I/O for input tables, output tables, point files, example records and scratch space."""
