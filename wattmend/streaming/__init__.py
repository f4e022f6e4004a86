"""Structured Streaming jobs that incrementally update stored tables as telemetry files arrive.

Meters send duplicate, revised and arbitrarily late rows. A watermark would drop some of them, and
without one Spark's state store would grow with every reading. Each job therefore keeps its state
in tables, and a micro-batch appends only its own rows and the aggregates they affect.
"""
