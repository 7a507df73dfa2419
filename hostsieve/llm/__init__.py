"""Operators that turn a raw text corpus into training data for a language model.

They take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless an operator
documents otherwise, edge cases are handled as follows:

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null `doc_id` are dropped, because no result could reference them.
- Rows are deduplicated by `doc_id`; if they differ, the row whose text sorts last is kept.
- Other columns are never read, regardless of their names. Operators that return documents pass them through.
- Empty input produces an empty result with the usual schema.
- Ties are broken by `doc_id`, so results don't depend on row order or partitioning.
"""
