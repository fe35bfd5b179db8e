"""Operators that turn a text corpus into training data: filter, deduplicate, sanitise, select, format and pack.

Inputs are DataFrames with an integer `doc_id` and a `text` column, or with `conv_id` and `messages`.
Per-document operations are column functions, which add no shuffle and leave all other columns
unchanged, regardless of their names. Texts are never truncated. The rest of the library does
not depend on this package.
"""
