"""Structured Streaming jobs that update tables incrementally as reports arrive.

Reports can arrive days late and must never be dropped, so no job uses a watermark. Without one,
the state store could never evict anything. State that grows over time is therefore kept in
time-partitioned tables, and each micro-batch reads only the partitions it affects.
"""
