"""Text corpus preprocessing for LLM training: filtering, deduplication, masking and packing.

Each operator is a DataFrame transformation in its own module. `queries` applies
them to the corpus tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the array kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
