"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with `doc_id` and `text` columns and handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Texts are never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. An output column overwrites any existing column with the
  same name.

Each operator documents how it handles null ids, duplicate rows and ties.
"""
