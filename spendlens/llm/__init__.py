"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator. Operators take DataFrames and column names, run
their work inside Spark tasks over whole texts, and keep what they store for
later steps in the shared folder named by ``spark.checkpoint.dir``. A null text
counts as an empty one, and repeated rows are separate documents unless an
operator's docstring says otherwise.
"""
