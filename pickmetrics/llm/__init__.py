"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators follow these conventions:

- A document table has a ``text`` column, plus a ``doc_id`` where rows need to be identified.
- Null text is treated as an empty string, and input text is never truncated.
- IDs may be null or duplicated. Each input row is evaluated and counted separately.
- Other columns pass through, but an output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
