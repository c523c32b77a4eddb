"""Operators that prepare a text corpus for language model training.

Documents are rows with an integer `doc_id` and a `text` column. Unless an operator documents otherwise:

- it returns one row per input row, so duplicate rows are preserved and empty input produces empty output;
- null text is treated as an empty string, and text is never truncated;
- other columns are ignored, regardless of their names;
- rows with the same `doc_id` are treated as the same document and are never deduplicated against each other;
- a row with a null `doc_id` is processed in isolation: nothing is removed from it, or from other rows because of it.
"""
