"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless
documented otherwise, null text is treated as empty, duplicate rows each get their own result,
empty input gives empty output, and output columns overwrite input columns of the same name.
Long texts are never truncated. Each text is processed in one task, with memory proportional to
its length, subject to Spark's 2 GB limit per value.

Nothing else in the library imports this package.
"""
