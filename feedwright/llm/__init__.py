"""Operators for preparing the text of a language-model training corpus.

The code that runs in Python workers ships with each task, so executors need
not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
