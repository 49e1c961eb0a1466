"""Text corpus preparation for LLM training: filtering, scanning, deduplication, tokenization, packing and sharding.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated, whatever its length.
- IDs may be null or duplicated. Rows are identified by ID and text together, and null IDs sort last.
- An empty input produces an empty result with the usual schema.
- Other columns may have any name and contain nulls. A column added by an operator overwrites one of the same name.
"""
