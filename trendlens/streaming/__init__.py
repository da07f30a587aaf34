"""Structured Streaming jobs that update stored tables incrementally.

These jobs do not use watermarks. Posts can arrive days late or have future timestamps, so a
watermark would drop valid rows. State is stored in RocksDB, so it need not fit in memory.
"""
