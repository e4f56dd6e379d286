"""Operators that turn a web crawl into training data for language models.

Unless documented otherwise, each operator takes *documents*, a DataFrame with ``doc_id`` and ``text``, and
returns all input rows and columns with its result columns appended. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
