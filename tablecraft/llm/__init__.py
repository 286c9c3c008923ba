"""Prepare text corpora for training language models.

* Extract and format: ``extraction`` (web pages), ``chat`` (conversations), ``bpe`` (tokens).
* Filter: ``quality`` (model-based score), ``line_rules`` (boilerplate), ``language``,
  ``url_rules``.
* Deduplicate: ``minhash`` (documents), ``repeats`` (passages), ``decontamination`` (benchmarks).
* Cluster: ``clustering`` (embeddings).
* Store: ``sharding`` (documents), ``manifest`` (their digests), ``model_files`` (fitted models).

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns. Other
columns pass through unchanged regardless of name, except that an output column overwrites an input
column with the same name. Empty input produces empty output. ``jobs`` runs each operator on the
tables in an input directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
