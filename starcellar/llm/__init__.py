"""Corpus preparation for language model training: cleaning, deduplication, scoring and mixing.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise, null
text is treated as empty, texts are processed in full, empty input produces empty output, and an output column replaces
any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so the package only needs to be installed where jobs are submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
