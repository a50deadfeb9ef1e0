"""Operators that turn a large text corpus into training data for language models.

All operators take a DataFrame with an integer ``doc_id`` and a string ``text`` column, and
handle edge cases consistently:

- Null text is treated as an empty string. Text is never truncated.
- A document is identified by its id and text. Rows that match on both are duplicates; rows with
  a null id, or with the same id but different text, are separate documents.
- Extra columns may have any name. Reports omit them, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
