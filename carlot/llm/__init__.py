"""Operators that turn raw documents and conversations into language-model training data.

Each module holds one operator with a general interface and one job
``(spark, source_dir) -> DataFrame`` that runs it over the stored tables.
Operators read only the columns they name, so inputs may carry further columns
of any name.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their tasks, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
