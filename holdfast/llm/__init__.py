"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with ``doc_id`` and ``text``. Unless its docstring says otherwise:

- null text is treated as empty, and text is never truncated;
- every input row produces one output row, including duplicates and rows with a null ``doc_id``;
- empty input produces an empty result with the usual schema;
- extra input columns are ignored, regardless of their names. Functions that return the documents
  themselves pass these columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle the functions that tasks call by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
