"""Text preprocessing for LLM training: filtering, deduplication, scanning and tokenization.

Operators take a DataFrame with a string `text` column and, if they compare documents, an integer
`doc_id`. Unless documented otherwise, each operator returns every input row, including
duplicates, and adds its results as new columns. These overwrite input columns of the same name;
all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
