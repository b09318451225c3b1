"""Corpus preprocessing for language model training: filtering, deduplication, packing and file formats.

Nothing else in the library depends on this package. See :mod:`forecourt.llm.corpus` for the edge-case
handling shared by all of its operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
