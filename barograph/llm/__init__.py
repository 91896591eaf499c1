"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty, and text is never truncated.
- ``doc_id`` may be null or duplicated. Rows are identified by ``(doc_id, text)``.
- Other columns are ignored regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual output schema.
- Intermediate results go to ``spark.checkpoint.dir``, so losing an executor reruns only its tasks.
"""
