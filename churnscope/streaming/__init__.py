"""Structured Streaming jobs that keep cleaned events and rollups current.

Each job reads a raw table folder as a file stream with a declared schema and
merges every micro-batch into result tables that are cut into cells by month
and by a hash bucket of merchant_id. A batch replaces only the cells it
touches, and every merge is idempotent and order-independent (minimum
event_id wins, counts are recomputed from the merged keys), so replays after a
restart, late rows and arbitrary batch boundaries all converge to the batch
result.
"""
