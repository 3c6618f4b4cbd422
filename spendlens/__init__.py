"""spendlens: purchase, loan and click analytics for an online shop, on Spark.

Layers, from the bottom up:

- :mod:`spendlens.functions` - column expressions that read the exports' text
  fields (amounts, times, click log pieces).
- :mod:`spendlens.sources` / :mod:`spendlens.sinks` - readers and writers.
- :mod:`spendlens.operators` - reusable DataFrame operators (per-user ledgers,
  set membership, skew-safe pair expansion, tokens, frequent values).
- :mod:`spendlens.plans` - the batch queries, DataFrame in, DataFrame out.
- :mod:`spendlens.streaming` - the same questions kept current on streams.
- :mod:`spendlens.jobs` - each query as a job over a folder of tables.
"""
