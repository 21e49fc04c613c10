"""Text preprocessing for language-model training: filtering, deduplication, scoring, formatting and encoding.

Unless documented otherwise, operators take DataFrames with an integer ``doc_id`` and a string ``text``. Additional
columns may have any name. Each operator's docstring describes how it handles nulls, duplicates and empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
