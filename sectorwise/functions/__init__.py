"""Row-level expressions built from Spark SQL functions.

Long expressions are built as SQL strings and parsed once, so they take a column name rather than a Column.
Helpers whose names end in ``_sql`` return SQL strings.
"""
