"""Operators that prepare a text corpus for training language models.

Documents have ``doc_id`` and ``text`` columns; vectors have ``vec_id`` and ``embedding``. The
following applies to every operator; see each docstring for operator-specific behaviour.

- Texts are processed in full. Task memory scales only with the task's longest text.
- An empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names. Operators that return documents
  pass them through unchanged, and all others ignore them.
- Results do not depend on input partitioning or row order.
- Intermediate tables are checkpointed to ``spark.checkpoint.dir``, so results survive executor
  loss.
"""
