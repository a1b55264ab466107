"""Prepare a text corpus for language-model training: deduplicate, filter, score, mix and pack.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, plus ``source`` where
documented. Null text is always treated as empty, and input text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
