"""Operators that turn raw text into training data for language models.

Each module holds one operator on DataFrames and the job that applies it to the
standard tables: quality rules, secret scans, chat formatting, mixing sources,
language-model scores, toxic passages, repeated passages, near-duplicate texts
and vectors, byte-level BPE, collocations, spelling variants and web archives.
"""

import sys

from pyspark import cloudpickle

# Tasks get the functions of this package with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
