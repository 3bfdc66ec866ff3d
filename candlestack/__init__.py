"""candlestack: daily stock-bar analytics on Spark DataFrames.

Operators take and return lazy DataFrames; nothing is collected to the
Spark driver.  See README.md for the module map.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Grouped pandas functions (per-company fits, streaming state) run on
# executors.  Shipping the package's code with them by value means the
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
