"""Operators that prepare text corpora for training language models.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Unless an operator says
otherwise, null text is treated as empty, other columns are ignored regardless of name, null or
duplicate ``doc_id`` values are passed through, and empty input produces empty output.

Intermediate results are written to the ``spark.checkpoint.dir`` directory, so they survive executor
loss. Run a job inside :func:`keelgap.storage.workspace.scratch` to clean them up afterwards.
"""
