"""Text preprocessing for language-model training: filtering, deduplication, mixing, tokenization and formatting.

Operators take and return DataFrames. Unless documented otherwise, they preserve all input rows and columns, and their
output columns overwrite existing columns of the same name. ``jobs`` applies each operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
