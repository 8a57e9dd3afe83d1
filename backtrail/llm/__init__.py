"""Prepare text corpora for language model training: filter, deduplicate, mix and encode.

Operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``. Unless
an operator documents otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes as the replacement character.
  Text is never truncated.
- A document is identified by the composite key of id and text. Duplicate rows get identical
  results. Rows that share only an id, or have a null id, are each evaluated on their own text.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read. Reports drop them and filters pass them through unchanged. An
  operator that adds columns overwrites existing columns of the same name.
"""
