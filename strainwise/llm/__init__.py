"""Operators that turn a text corpus into training data for language models.

They take a DataFrame with the columns ``doc_id`` and ``text``. Null text is treated as an empty
string, and an empty input produces an empty result. Operators that return the input rows overwrite
any column with the same name as an output column; the others ignore extra columns.

Nothing else in the library depends on this subpackage.
"""
