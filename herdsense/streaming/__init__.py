"""Structured Streaming jobs over arriving readings.

Aggregations are kept as mergeable partial aggregates: each micro-batch's
partials are appended (tagged with batch id and write attempt) and the current
result merges them.  This handles readings that arrive late by any amount
without unbounded state in the stream, survives restarts (a replayed batch is
counted once), and never rewrites earlier output.
"""
