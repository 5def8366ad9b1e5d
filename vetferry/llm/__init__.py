"""Preparation of text corpora for training language models: filtering, deduplication, scoring and packing.

Nothing else in the library depends on this package. Its executor-side code is pickled by value, so executors need
only the third-party libraries and not vetferry itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
