"""Text corpus preparation for language model training: filtering, deduplication, scoring and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pandas and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
