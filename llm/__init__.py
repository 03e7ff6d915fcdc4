"""Operators that prepare text for training language models, and their queries.

Python functions that run on the executors are shipped with the job, so the
workers need no installed copy of this package.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
