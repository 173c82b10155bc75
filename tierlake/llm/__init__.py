"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library imports this package. Its functions are pickled by value with each task, so
executors need NumPy, PyArrow and xxhash installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
