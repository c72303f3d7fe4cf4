"""Corpus preparation for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame with an integer `doc_id` and a `text` column. Operators that return
documents preserve all other columns; added columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
