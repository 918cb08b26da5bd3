"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or vectors, or page
addresses) and the query that applies it to a whole table. Python code that
runs inside Spark tasks is shipped to the executors with the job, so a cluster
needs numpy, pyarrow and this package on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
