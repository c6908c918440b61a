"""Structured Streaming versions of the batch jobs. Each maintains a table matching the batch result so far.

Late rows are never dropped, so there are no watermarks and state grows with the number of keys. On a
cluster, enable the RocksDB state store via ``spark.sql.streaming.stateStore.providerClass``.
"""
