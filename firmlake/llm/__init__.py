"""Operators that turn raw documents, web pages and chats into training data for language models.

Document operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise, null
text is treated as empty, null IDs sort last, rows with duplicate IDs are each evaluated on their
own text, and output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
