"""Operators that turn a large text corpus into training data for language models.

Unless documented otherwise, an operator takes documents with an integer ``doc_id`` and a string
``text``. Nulls and duplicate rows are allowed. When an operator returns the input columns,
its output columns replace those of the same name and all others pass through unchanged.
"""
