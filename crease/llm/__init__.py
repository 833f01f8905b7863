"""Preparation of text corpora for language-model training: filters, deduplication, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers whole, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
