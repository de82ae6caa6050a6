"""Structured Streaming jobs that update tables incrementally as files and landed rows arrive.

No job drops late data, so none uses a watermark. State that grows with the data is stored on disk, in Parquet
tables or RocksDB. Results are independent of arrival order and of when a job is stopped and restarted.
"""
