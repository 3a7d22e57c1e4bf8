"""Streaming jobs that update report metrics incrementally instead of waiting for the nightly restore.

Billing rows can arrive months late and must still be counted, so no job sets a watermark. The stored
results are independent of arrival order, batch sizes and restarts.
"""
