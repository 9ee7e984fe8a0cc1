"""Prepare a text corpus for training a language model: filter, deduplicate, redact, mix and pack.

Documents are rows with an integer `doc_id` and a `text`. Unless its docstring says otherwise, every
operator here follows these rules:

- Null text is treated as an empty string, and long texts are never truncated.
- Every input row, including duplicates, produces one output row. Empty input gives empty output.
- Other columns are passed through. An output column overwrites an input column of the same name.
- Intermediate tables go to `spark.checkpoint.dir`, so losing an executor only reruns its own tasks.

Nothing else in the library depends on this package.
"""
