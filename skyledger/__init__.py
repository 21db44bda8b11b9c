"""Weather readings on Spark: ingestion, cleaning, monitoring and forecasting."""

import sys

from pyspark import cloudpickle

# Pickle the few Python UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
