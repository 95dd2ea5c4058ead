"""Preparation of text corpora for language-model training: cleaning, deduplication, search and packing.

Each module holds one operator over DataFrames; :mod:`lapframe.llm.jobs` applies
them to a folder of tables. Functions that run in Python workers travel with
the plan, so the workers need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
