"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``. Additional input columns never collide with an operator's
internal columns. This package builds on the library's general operators, which do not depend on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with the tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
