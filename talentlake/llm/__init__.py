"""Preparing text corpora for training: filters, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Ship this subpackage's functions by value, so workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
