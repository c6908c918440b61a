"""The three classifiers. Each implements ``fit``, ``predict``, ``save`` and ``load``, and operates on DataFrames."""
