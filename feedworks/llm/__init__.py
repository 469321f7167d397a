"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Null text is treated
as empty, and other columns never affect the result. The rest of the library does not depend on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
