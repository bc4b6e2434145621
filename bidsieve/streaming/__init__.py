"""Structured Streaming jobs that keep stored tables up to date.

No job uses a watermark, because a contract may arrive years late and must still be included. The
final table contents are independent of micro-batch boundaries, arrival order and restarts.
"""
