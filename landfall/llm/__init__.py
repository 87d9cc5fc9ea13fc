"""Operators that turn a raw text corpus into training data for a language model.

Operators take documents with an integer ``doc_id`` and a ``text``. Null text is treated as empty,
invalid UTF-8 bytes are treated as U+FFFD, text is never truncated, and empty input produces an
empty result. Unless documented otherwise, an operator returns its input rows with columns added,
overwriting any input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
