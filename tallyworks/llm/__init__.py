"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with ``doc_id`` and ``text`` columns and follows these conventions:

* Null text is treated as empty, and text is never truncated.
* ``doc_id`` may be null or duplicated. Reports return one row per input row.
* Reports ignore all other columns and filters pass them through unchanged, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""
