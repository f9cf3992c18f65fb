"""Operators that prepare a text corpus for training language models.

Each operator is a DataFrame transformation; ``jobs`` applies them to the tables in a source folder. Documents are
rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library imports this package.
"""

from pyspark import cloudpickle

import docloom

# Pickle the library by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(docloom)
