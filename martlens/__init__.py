"""martlens: commerce marts, text counts, generated cohorts, table layouts and
streaming ingest, written as Spark DataFrame jobs.

Subpackages:

- ``sources``: typed table readers, CSV and text loaders, catalog helpers.
- ``functions``: column expressions (exact rounding, ages, tokens, draws).
- ``operators``: reusable DataFrame operators (global rank, shares,
  sorted writes, Parquet footer scans, data checks).
- ``plans``: the jobs themselves, each a function from tables to a DataFrame.
- ``streaming``: Structured Streaming ingest into Parquet targets.
"""

__version__ = "0.1.0"
