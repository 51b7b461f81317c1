"""Operators that turn a large text corpus into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

* null text is treated as an empty string, and invalid UTF-8 bytes as replacement characters;
* texts are never truncated, regardless of length;
* duplicate rows are each processed, and a null ``doc_id`` is passed through like any other;
* other input columns are ignored, and a result column replaces a ``keep`` column of the same name;
* empty input produces an empty result with the usual schema.

Task code is pickled by value and shipped with the job, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
