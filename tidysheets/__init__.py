"""Turn spreadsheet-style fuel sales reports into clean monthly time series with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
