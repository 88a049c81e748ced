"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame with `doc_id` and `text`, and process texts without truncation. Unless
documented otherwise, they return one row per input row (none for empty input) and preserve all
input columns. Output columns replace input columns of the same name; no other names can collide.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
