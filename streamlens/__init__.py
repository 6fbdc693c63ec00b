"""streamlens: keyed event-stream analytics on Spark DataFrames.

The library turns raw sensor lines and text lines into typed readings and
word tokens, and offers the operators a monitoring team runs over them:
filters and routing, running counts and sums, event-time windows with
watermarks, stateful jump and rising-temperature alerts, approximate
summaries, and sinks for files, message topics, relational tables,
key-value hashes and search indexes.  Every operator is a plain function
from DataFrame to DataFrame, so it composes with ``DataFrame.transform``
and runs the same plan on a laptop and on a cluster.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Python functions handed to Spark (state handlers, summaries) are
    # pickled with their code, so executors need not have the package
    # installed to run them.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
