"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and sharding.

Operators take a DataFrame and add columns to it. Unless documented otherwise, they all follow these rules:

- Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
- Null text is treated as an empty string, and text is never truncated. IDs may be null or duplicated.
- Other columns pass through unchanged, but a column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
