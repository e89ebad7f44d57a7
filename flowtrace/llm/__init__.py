"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. All of them
treat null text as empty, allow null and duplicate ids, and return empty output for empty input.
Columns added by an operator overwrite input columns with the same names; other columns are
never read, regardless of their names.

Nothing else in flowtrace depends on this package.
"""
