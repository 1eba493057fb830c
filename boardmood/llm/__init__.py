"""Prepares a text corpus for training language models: filtering, deduplication, tokenising and sharding.

Operators take a DataFrame of documents with a ``text`` column and, where documents are compared or stored, an integer
``doc_id`` column. Unless an operator documents otherwise:

- it returns one row per input row, including duplicates, and no rows for an empty input;
- other columns pass through, except that a result column replaces an input column of the same name;
- null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD;
- texts are never truncated, and a worker holds a few megabytes of them at a time, or one text if that is larger.

Worker code is pickled by value and shipped with each task, so the library need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
