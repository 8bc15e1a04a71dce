"""Text and embedding preprocessing for language model training.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns. Embedding operators take one with
``vec_id`` and ``embedding`` columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
# Code that runs in a task must therefore not reference the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
