"""Corpus preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with an integer `doc_id` and a `text` column, and return one row per
input row. Other columns pass through unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need only the third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
