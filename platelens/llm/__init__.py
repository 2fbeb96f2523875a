"""Operators that prepare a text corpus for training language models.

Unless otherwise documented, ``documents`` is any DataFrame with an integer ``doc_id`` column and a
string ``text`` column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
