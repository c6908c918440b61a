"""Batch jobs. Each takes DataFrames and an output folder, and writes its tables under fixed names inside it."""
