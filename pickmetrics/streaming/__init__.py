"""Structured Streaming jobs that incrementally update tables as picks or history updates arrive.

Picks may be booked weeks late and must never be dropped, so no job uses a watermark. Processed
picks are tracked in the RocksDB state store and never re-read. Each micro-batch either appends its
rows to an output table or rewrites only the affected daily partitions. Results are independent of
arrival order, batch size, restarts and wall-clock time.
"""
