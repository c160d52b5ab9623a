"""Operators that prepare text corpora for training language models.

- `html_text`: main content extraction and boilerplate removal for web pages.
- `language`: document language identification.
- `exact_dedup`, `simhash`: exact and near-duplicate detection.
- `pii`: detection of personally identifiable information and its context keywords.
- `mixing`: document sampling rates that match target source weights.
- `chat`: formatting of prompts, instructions and messages as conversations with a loss mask.
- `packing`: packing of tokens into fixed-length sequences.
- `sharding`: stable assignment of documents to shards.
- `neighbours`: nearest-neighbour search over embeddings.
- `queries`: each operator as a function of a SparkSession and a data directory.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
