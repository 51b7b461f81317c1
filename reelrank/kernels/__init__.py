"""NumPy kernels that each task runs on one bounded block of data. Spark handles partitioning and shuffling.

The kernels are pickled by value, so executors need NumPy and PyArrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
