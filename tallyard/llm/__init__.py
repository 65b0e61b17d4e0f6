"""Training data preparation for language models.

The operators are table-agnostic DataFrame transformations; ``queries`` applies them to a data
directory. Nothing else in the library depends on this package.

Unless an operator documents otherwise, documents are rows with an integer ``doc_id`` and a
``text`` column, and:

- null text is treated as empty, and text is never truncated;
- rows with a null id are dropped, since results cannot reference them;
- rows that share an id count as the same document, not as duplicates of each other;
- other columns are ignored or passed through unchanged, regardless of name or value;
- empty input produces an empty result with the usual schema.
"""
