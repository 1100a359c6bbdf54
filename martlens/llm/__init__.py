"""Operators that prepare a text corpus for language-model training.

Functions that run inside tasks are shipped with the task, so executors need the
numeric and tokenizer libraries but not this package on their Python path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
