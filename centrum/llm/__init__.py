"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator on a DataFrame and a job of (spark, data_dir)
that applies it to its whole table.  Functions that run inside tasks are
shipped with the job itself, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
