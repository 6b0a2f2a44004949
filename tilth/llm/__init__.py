"""Operators that turn a text corpus into training data for language models. Nothing else in Tilth depends on them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. IDs may be null or duplicated, and other columns
may have any name. Each operator's docstring describes how it handles such rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task functions by value, so executors don't need Tilth installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
