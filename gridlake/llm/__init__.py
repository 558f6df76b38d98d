"""LLM training data preparation for text, web pages, chats and embeddings.

Nothing else in gridlake depends on this package. :mod:`gridlake.llm.jobs` applies each operator to
a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
