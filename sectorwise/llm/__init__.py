"""Operators that prepare a text corpus for training language models.

They read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name. Null text is treated as an
empty string. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
