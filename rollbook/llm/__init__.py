"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. A documents table has an integer ``doc_id`` column and a
``text`` column. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
