"""Pipeline jobs that take input DataFrames, compose operators and write to the given output paths."""
