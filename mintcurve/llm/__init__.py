"""Prepare text corpora for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
read only the columns they specify, so additional columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
