"""Syncs that run as Structured Streaming queries.

None of them uses a watermark. Late, out-of-order or duplicate delivery does not change the result.
"""
