"""Text preprocessing for language model training: filtering, deduplication, counting and mixing.

The operators take *documents*, a DataFrame with a long ``doc_id`` and a string ``text``. Reporting
operators return one row per input row and ignore other columns. Cleaning operators (``drop_*``,
``keep_*``) preserve the input columns, regardless of their names. Nearest-neighbour search and
clustering take *embeddings* instead, with a long ``vec_id`` and an array ``embedding``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
