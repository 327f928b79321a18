"""Prepare text corpora for LLM training: extraction, filtering, deduplication and tokenization.

All operators follow these conventions and document any additional behaviour:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Duplicate rows and rows with duplicate or null ids get no special handling.
- Empty input produces an empty result with the same output schema.
- Other columns pass through regardless of name, except that an output column replaces an input
  column of the same name.
- Lineage is truncated only by writing tables to shared storage, so executor loss is always
  recoverable. Some operators read their input more than once, so it must be deterministic.
"""
