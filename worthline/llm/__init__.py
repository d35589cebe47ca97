"""Text corpus preprocessing for language-model training.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns,
treats null text as an empty string, and returns one output row per input row, including
duplicates and rows with null ids. Empty input produces empty output. Operators that add columns
overwrite existing columns of the same name; all other operators ignore extra input columns.

Nothing else in ``worthline`` depends on this package.
"""
