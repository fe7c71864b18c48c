"""Small NumPy kernels that run inside Spark tasks, on batches that Spark has partitioned, joined or size-limited.

They import nothing else from the library and are pickled by value, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
