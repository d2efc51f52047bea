"""Corpus preprocessing for language model training. Nothing else in the library depends on it.

The operators run small NumPy kernels on Arrow batches. The kernels are pickled by value with the
tasks, so executors need NumPy, PyArrow, xxhash and tokenizers, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
