"""Structured Streaming jobs that incrementally update stored tables from the input feeds.

Late data is never dropped, so no job uses a watermark. Results are independent of arrival order,
micro-batch boundaries and restarts.
"""
