"""Corpus preprocessing for language model training.

A documents table has an integer `doc_id` column, a `text` column and any number of other columns. Unless
documented otherwise, each operator:

- processes the full text and treats null text as empty;
- returns one row per input row, including duplicates and null IDs, and no rows for empty input;
- passes other columns through, except that an output column overwrites an input column of the same name.

Nothing else in the library imports this package.
"""
