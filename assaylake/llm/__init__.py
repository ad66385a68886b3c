"""Prepare a text corpus for language model training: filter, deduplicate, redact, tokenize, pack.

Every operator takes DataFrames and returns a DataFrame, and all handle edge cases the same way:

- Null text is treated as an empty string, and invalid UTF-8 bytes become the replacement character.
- Texts are read in full regardless of length, so a task's memory use scales with its longest text.
- Empty input produces an empty result with the usual schema.
- An output column overwrites an input column of the same name. Other columns never affect the result,
  and operators that add columns pass them through unchanged.
- Row-wise operators keep duplicate rows and need no id. Operators that compare or order rows
  identify documents by id: rows with a null id are dropped, and rows that share an id are
  deduplicated (see ``frames.deduplicate_by_id``).
"""
