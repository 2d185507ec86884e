"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Unless documented otherwise, each operator reads the columns
``doc_id`` (an integer) and ``text``, ignores all others, treats null text as empty, and returns one row per
input row. Rows with null or duplicate ids are preserved, and an empty input produces an empty result.
"""
