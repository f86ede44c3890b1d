"""Corpus preparation for LLM training: extraction, filtering, deduplication, mixing, sharding and auditing.

The operators accept any document table, with configurable column names. They share these conventions:

- Null text is treated as an empty string, and texts are never truncated.
- Rows with null or duplicate ids are processed like any other row. Where ordering matters, null ids sort last.
- Other columns are passed through. An input column with the same name as an output column is overwritten.
- Empty input produces an empty table with the usual output schema.
- Results don't depend on input ordering or partitioning.
"""
