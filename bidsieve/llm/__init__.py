"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Its functions that run inside tasks are pickled
by value, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
