"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and formatting.

Every operator takes DataFrames and returns a DataFrame. Unless its docstring says otherwise:

- An operator that adds columns preserves all input rows and columns. An input column with the same name as an
  added column is overwritten; no other name is reserved.
- Null text is treated as an empty string. Texts are never truncated.
- A document is identified by its integer id and its text. Rows that match on both get the same result, and
  rows that share only an id are processed independently. Null ids sort last.
- Empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
