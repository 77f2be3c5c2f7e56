"""Text preprocessing operators for language model training. See README.md in this package for details.

All document-level operators follow these conventions:

- They preserve the input rows and columns and append their result columns. An input column with the same name
  as a result column is replaced; no other name can collide.
- Each row is treated as a separate document, even if rows or ids are duplicated or an id is null.
- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Empty input produces an empty result.
"""
