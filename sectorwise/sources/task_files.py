"""Executor-side access to shared storage through PyArrow file systems."""

from __future__ import annotations

import re
import string
import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI, which may contain non-ASCII characters, to a PyArrow file system and path."""
    return FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe=string.punctuation)
    )
