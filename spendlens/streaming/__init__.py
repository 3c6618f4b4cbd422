"""Streaming jobs: the batch questions kept current as input arrives."""
