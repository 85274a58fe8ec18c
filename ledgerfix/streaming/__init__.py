"""Structured Streaming versions of the correction jobs.

Every stream keeps its progress in a checkpoint folder, so a restart neither
loses nor repeats input. Sinks are either Spark's exactly-once file sink or
`foreachBatch` writers that key their output by batch id, so replaying a
batch after a failure rewrites the same output instead of adding to it.
"""
