"""Text corpus preprocessing for language model training: filter, deduplicate, tokenize, pack.

Document operators read the columns ``doc_id`` (an integer) and ``text``; vector operators read
``vec_id`` and ``embedding``. Other columns may have any name. When an operator adds a column, it
overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
