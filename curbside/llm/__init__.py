"""Corpus preprocessing for language model training: cleaning, deduplication, mixing, packing and sharding.

Per-document operators are column functions, so they can be applied to any DataFrame without a shuffle. Cross-row
operators take and return DataFrames, and shuffle only ids, sizes and hashes where possible.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
