"""Preparing training text: near copies, line cleaning, tokens, language, quality, archives, licences.

Worker functions of this package travel to executors by value, so a job runs
from any folder without installing the package on the cluster.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
