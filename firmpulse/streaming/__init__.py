"""Streaming jobs that incrementally update stored tables as response, article and bar files arrive.

Results are independent of micro-batch boundaries and arrival order, and each job
recovers from a restart without losing or duplicating rows.
"""
