"""Streaming jobs that update the lake incrementally as files land.

Providers correct historical data, so arbitrarily late rows must be accepted. A watermark would drop them, and without
one Spark's state store would grow unbounded. State is therefore stored in the same lake tables that serve queries.
"""
