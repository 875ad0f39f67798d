"""Text analytics for service tickets on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize the few NumPy helpers that run inside tasks by value, so that this package does not
# need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
