"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- Null text is treated as empty, and text is never truncated.
- A row with a null id gets a surrogate id derived from its text, which sorts after regular ids.
- Operators that report on documents ignore all other columns. Operators that filter or rewrite
  documents preserve all input columns, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
