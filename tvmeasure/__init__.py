"""Connected-TV advertising measurement on Apache Spark."""

import sys

from pyspark import cloudpickle

from tvmeasure.scope import Period, Scope
from tvmeasure.sources.storage import Output
from tvmeasure.sources.tables import Tables

__all__ = ["Output", "Period", "Scope", "Tables"]

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
