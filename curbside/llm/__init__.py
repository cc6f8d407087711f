"""Corpus preparation for language-model training.

Each module holds one operator with a general DataFrame interface;
``queries`` applies the operators to the standard tables.
"""

import sys

from pyspark import cloudpickle

# Executors get the code of this package with each task and need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
