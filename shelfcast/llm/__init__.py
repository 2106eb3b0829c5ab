"""Text corpus preparation for language-model training: cleaning, deduplication, search and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle the array code by value with each task, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
