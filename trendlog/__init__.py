"""trendlog: text counting, trending hashtags, task telemetry and log-event jobs on Spark.

Python code that runs on executors (pandas UDFs, partition functions and
delivery transports) is shipped to the Python workers by value, so a cluster
needs no separate install of this package on its executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
