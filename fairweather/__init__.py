"""Join weather station data with hotel nights by department and month, using Apache Spark."""

import sys

from pyspark import cloudpickle

from fairweather.rules import CORRECTED, ORIGINAL, Rules

__all__ = ["CORRECTED", "ORIGINAL", "Rules"]

# Pickle the few NumPy helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
