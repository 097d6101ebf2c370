"""Preparing a text corpus for model training: cleaning, deduplication, mixing and encoding.

Every operator takes DataFrames and plain parameters and returns a DataFrame;
``queries`` applies them to the tables of a corpus folder.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run in tasks travel with the job, so executors need no copy of this package.
register_pickle_by_value(sys.modules[__name__])
