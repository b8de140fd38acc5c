"""Operators that prepare a text corpus for language-model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and handles edge
cases the same way:

- A null text is treated as an empty string. A null ``doc_id`` sorts last.
- Rows with the same ``doc_id`` tie in the ordering. Each row's result is based on its own text.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema. Texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
