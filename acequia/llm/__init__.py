"""Text corpus preparation for language model training: filtering, deduplication, formatting and packing.

Documents are rows with an integer `doc_id` and a `text` column. See this package's README.md for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
