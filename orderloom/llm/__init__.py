"""LLM training data preparation: extraction, filtering, redaction, deduplication, search and tokenization.

Operators take and return DataFrames. ``queries`` applies each of them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
