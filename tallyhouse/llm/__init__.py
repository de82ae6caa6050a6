"""Text preprocessing for language model training: filtering, deduplication, mixing, archives and token files.

Document tables have `doc_id` and `text` columns. A *word* is a sequence of characters other than ASCII whitespace.
See README.md in this directory for how the operators fit together.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
