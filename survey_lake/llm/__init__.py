"""Text preprocessing for language model training: language identification, filtering, deduplication and packing.

The operators take DataFrames. Unless documented otherwise, they read only the ``doc_id`` (integer)
and ``text`` columns, so additional columns may have any name. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
# For the same reason, broadcast variables hold only built-in and NumPy values.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
