"""NumPy and Arrow arithmetic that runs inside tasks, on one batch or shard of rows at a time.

Tasks receive this package's code with their closure, so executors need not have the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
