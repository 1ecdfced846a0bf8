"""Operators that turn a text corpus into language-model training data.

A corpus is a DataFrame with ``doc_id`` (bigint) and ``text`` columns. Throughout this package, null text is treated
as an empty string, text is never truncated, and empty input produces empty output. Each operator selects only the
columns it needs, so extra input columns never collide with its own.
"""
