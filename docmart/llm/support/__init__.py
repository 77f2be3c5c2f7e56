"""Shared utilities for the text operators: DataFrames, Arrow batches, tokenisation, packed shuffles and worker files."""
