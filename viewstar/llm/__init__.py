"""Operators that prepare text, pages, chats and vectors for model training.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a folder.

Functions of this package that run inside tasks are sent to the workers by value,
so executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
