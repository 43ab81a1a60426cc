"""Structured Streaming jobs that update stored tables as results, scans, manifests and requests arrive.

Data can arrive months late and must still be included, so no job uses a watermark. State is stored in RocksDB.
"""
