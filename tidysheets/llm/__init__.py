"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions, in addition to those in their own docstrings:

- Documents have an integer `doc_id` and a `text`. Null text is treated as empty, and text is never truncated on read.
- Operators that add columns preserve the existing ones, but overwrite any column with the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to `spark.checkpoint.dir`, so they survive executor loss.
"""
