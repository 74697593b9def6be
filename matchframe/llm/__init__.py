"""Text corpus preparation for training: filtering, classification, deduplication, tokenization and web archives.

Operators read ``doc_id`` and ``text``, or ``page_id``, ``url`` and ``html``. They ignore all other
columns, so input column names can't collide with internal ones.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
