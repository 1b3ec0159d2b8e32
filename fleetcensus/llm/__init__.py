"""Operators that prepare text and embeddings as training data for language models.

Operators select only the columns they need, so extra columns never collide with internal ones.
Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
