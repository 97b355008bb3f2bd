"""Text preprocessing for LLM training: crawl archives, filtering, deduplication, data mixing and tokenization.

Nothing else in the library imports this package. Its operators pass other input columns through regardless of their
names, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
