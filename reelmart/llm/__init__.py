"""Text corpus preparation for LLM training: extraction, filtering, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
