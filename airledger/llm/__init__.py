"""Operators that turn crawled pages and raw documents into training data for language models.

Every operator processes full texts of any length, returns no rows for empty input, and uses only
its documented columns, regardless of other column names. Each docstring describes how nulls, ties
and duplicate rows are handled. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
