"""Operators that prepare text and web pages for language-model training.

Code for Python workers is sent along with the tasks, so executors need not
have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
