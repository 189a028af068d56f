"""Close-encounter and traffic analytics for ships' position reports, on Spark.

A *fix* is a single position report from a vessel, and ``mmsi`` is the vessel's identifier.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
