"""Prepare a text corpus for training language models.

Nothing else in cabinvoice depends on this package. Its code is pickled by value with each task,
so executors need numpy, pandas, pyarrow, xxhash, tiktoken and tokenizers, but not cabinvoice.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
