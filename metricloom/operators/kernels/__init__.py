"""NumPy kernels that run on executors, on batches Spark has already aggregated and partitioned.

They are pickled by value and shipped with the job, so the library need not be installed on the
executors. For this to work, these modules must not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
