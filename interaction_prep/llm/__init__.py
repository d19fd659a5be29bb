"""Operators for preparing text corpora to train language models.

Each module is one operator over a table of documents (or vectors); ``queries`` holds the
functions of ``(spark, data_dir)`` that apply them to a folder of tables. Functions that run
inside tasks are pickled by value, so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
