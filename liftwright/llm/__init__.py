"""Operators that prepare a text corpus for language model training.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns and
returns all input rows with its result columns added:

* Null text is treated as empty, and text is never truncated.
* ``doc_id`` may be null or duplicated. Each input row produces exactly one output row.
* Result columns overwrite input columns of the same name. All other columns pass through unchanged.
* Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
