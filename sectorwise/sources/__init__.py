"""Readers and writers: stored tables, raw deliveries, tab-separated exports, keyed tables and model folders."""
