"""Text corpus preparation for language-model training: filter, deduplicate, mix, tokenize and shard.

A corpus is a DataFrame with the columns `doc_id` and `text`. All operators follow these conventions:

- A report, such as `assess_quality`, returns one row per input row and ignores other input columns.
- A transformation, such as `drop_low_quality`, passes through all other columns, regardless of name.
- Null text is treated as an empty string. Text is never truncated.
- `doc_id` may be null or duplicated: each row is treated as a separate document.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
