"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library imports this package. Its task functions are pickled by value, so
executors need the third-party dependencies but do not need the package itself installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
