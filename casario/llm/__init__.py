"""Prepare a text corpus for training language models.

A document is a row with an integer `doc_id` and a string `text`. Unless an operator documents
otherwise, null text is treated as empty, null or duplicate ids get no special handling, and columns
that an operator adds replace input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
