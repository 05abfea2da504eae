"""Operators that turn crawled text into training data for language models.

A *document table* has ``doc_id`` and ``text`` columns and may have others. Every operator processes whole documents,
treats null text as empty, and returns an empty result for empty input. Ids may be duplicated or null; wherever the
smallest id is selected, nulls sort last. Extra columns never affect an operator, regardless of their names.
Pass-through columns keep their values unless overwritten by a documented output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
