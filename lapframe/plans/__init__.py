"""Analyses built from the operators.

Functions that run in Python workers travel with the plan, so the workers need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
