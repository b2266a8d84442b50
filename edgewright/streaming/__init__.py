"""Structured Streaming jobs that incrementally update the graph tables from incoming feeds.

Results are independent of micro-batch boundaries, arrival order, duplicates and restarts. To
guarantee this, no job uses a watermark: duplicate and late events are handled no matter how late
they arrive, and state grows with the number of keys.
"""
