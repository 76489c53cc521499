"""Preparation of text corpora for training language models.

Every module is one operation on a DataFrame of documents, pages or vectors.
``reports`` applies the operations to stored tables.

Functions that run in Python workers are sent with their code, so executors
need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
