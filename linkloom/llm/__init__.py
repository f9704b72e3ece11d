"""Operators that prepare text corpora for training language models.

All operators handle these edge cases the same way; see each docstring for additional rules:

- Null text is treated as an empty string, and text is never truncated.
- An empty input produces an empty result with the usual schema.
- An operator that adds columns overwrites existing columns of the same name and preserves all others.
"""

import sys

from pyspark import cloudpickle

# Pickle code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
