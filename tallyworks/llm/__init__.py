"""Operators that prepare a text corpus for language model training. Nothing else in the library depends on them.

They take a DataFrame with an integer `doc_id` and a `text` column. Both are nullable, and duplicate rows are
allowed. Other columns never affect results, regardless of name; filters pass them through unchanged.
"""
