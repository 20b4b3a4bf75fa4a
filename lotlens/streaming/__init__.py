"""Structured Streaming jobs.

Each job stores its checkpoint next to its tables, processes all available input and then exits, so a scheduler can
run it as often as needed. Pass an `interval` to keep it running instead. Results are independent of micro-batch
boundaries, and replaying a batch after a restart is idempotent.
"""
