"""Next-token training data and data-parallel training on Apache Spark."""

import sys

from pyspark import cloudpickle

from seqframe.operators.averaging import average_parameters
from seqframe.operators.embedding import WordVectors, embed_blocks, embed_tokens
from seqframe.operators.tensors import to_tensors
from seqframe.operators.tokens import index_tokens, tokenize
from seqframe.operators.windows import (
    anchored_windows,
    count_windows,
    pad_sequences,
    sliding_windows,
    split_context_target,
)
from seqframe.plans.run_records import write_run_stats
from seqframe.settings import Layout, Training, Windowing
from seqframe.sources.store import Store

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Layout",
    "Store",
    "Training",
    "Windowing",
    "WordVectors",
    "anchored_windows",
    "average_parameters",
    "count_windows",
    "embed_blocks",
    "embed_tokens",
    "index_tokens",
    "pad_sequences",
    "sliding_windows",
    "split_context_target",
    "to_tensors",
    "tokenize",
    "write_run_stats",
]
