"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``.
Unless documented otherwise, every operator handles edge cases as follows:

* Each input row produces one output row, including duplicates and rows with a null id, so empty
  input produces an empty result.
* Null text is treated as an empty string, and invalid UTF-8 is decoded as U+FFFD.
* Documents are processed whole. Task memory scales with the longest document, not the corpus size.
* When the smallest id is selected, null ids sort last.
* Extra columns never affect the result. A column named like an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies but not peerlake itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
