"""Corpus preparation for LLM training: filtering, deduplication, tokenization and archives.

A *document* is a row with an integer ``doc_id`` and a ``text``. Both are nullable, and duplicate
rows are allowed. No other package in the library depends on this one.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
