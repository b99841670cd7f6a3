"""Purchase popularity and outlier-tolerant k-center clustering for Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value so they ship with each task and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
