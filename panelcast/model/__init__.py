"""The residual network: data-parallel training, scoring and storage."""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the required code with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
