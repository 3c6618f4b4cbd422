"""Batch queries: DataFrames in, DataFrames out."""
