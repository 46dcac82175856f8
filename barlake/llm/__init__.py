"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``. Unless documented otherwise,
they handle edge cases the same way:

- Null text is treated as an empty string, and long texts are never truncated.
- A null ``doc_id`` sorts last. Duplicate rows each get their own result.
- Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite columns of the same name and pass all others through.
"""
