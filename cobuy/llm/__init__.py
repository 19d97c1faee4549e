"""Preparing text collections for language-model training.

Functions that run in Python tasks are sent to the executors by value, so the
workers need numpy and pyarrow but no installation of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
