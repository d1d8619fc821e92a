"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Unless documented otherwise, each document
operator follows these conventions:

- It reads ``doc_id`` (an integer) and ``text``, and returns one row per input row. Empty input gives empty output.
- Null text is treated as an empty string. Text is never truncated.
- Ids may be null or duplicated. Rows with the same id and text get the same result.
- Other columns are passed through regardless of name, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
