"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. All of its operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD. Text is never truncated.
- Operators that add columns preserve all rows and all other columns. An input column with the same name as an
  output column is overwritten.
- Empty input produces an empty result with the usual schema.

Task code is pickled by value, so the package does not have to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
