"""Incrementally update tables from landing zone files with Structured Streaming.

Records are accepted no matter how late they arrive, so a watermark could never evict state. The target table holds
the state instead: each micro-batch is reduced independently and then merged into the affected partitions.
"""
