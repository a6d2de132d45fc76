"""Prepare text corpora for language model training.

The operators share these conventions:

- Column names are configurable. Reports ignore all other columns and filters pass them through unchanged,
  regardless of their names.
- Null text is treated as an empty string, and an empty input produces an empty result with the usual schema.
- IDs may be null or duplicated. Each operator documents how it handles such rows.
- Data that is read twice is first materialized to ``spark.checkpoint.dir``, so executor loss is always tolerated.

Nothing else in the library imports this package.
"""
