"""Training corpus preparation: filtering, scanning, deduplication, tokenization and packing.

Operators accept any DataFrame with their required columns. Those that add columns preserve the
rest, overwriting any with the same name as an output column. :mod:`eventdock.llm.jobs` applies each
operator to a directory of datasets.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
