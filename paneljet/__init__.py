"""paneljet: longitudinal person-day panels on Spark.

Raw wearable readings, episode logs and daily diaries are turned into one row
per person per day, cleaned and transformed in stages, and profiled for data
quality, missingness and distribution shape. Every operator is a lazy
``DataFrame -> DataFrame`` function, so Catalyst plans the whole job.
"""

import sys

from pyspark import cloudpickle

from paneljet.spec import KEY

__all__ = ["KEY"]
__version__ = "0.1.0"

# Functions that run in Python workers travel with their code, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
