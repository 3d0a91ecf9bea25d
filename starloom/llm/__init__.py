"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and handles edge cases the same way: rows
with a null id are dropped, rows are deduplicated by id (keeping the maximum text value), unused
columns are ignored regardless of name, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
