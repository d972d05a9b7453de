"""Operators that turn raw pages, documents and conversations into training data for language models.

Nothing else in the library depends on this package. Its executor-side functions are pickled by value, so the library
only needs to be installed on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
