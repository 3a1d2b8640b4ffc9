"""LLM training data preparation: extraction, filtering, deduplication, mixing and packing.

Document operators read the `doc_id` and `text` columns and return either their own columns or
unmodified input rows, so additional input columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors need only this package's dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
