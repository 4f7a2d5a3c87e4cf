"""Operators that turn a text corpus into training data for language models. See ``README.md`` for an overview.

All operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and handle edge cases the same way:

* Null text is treated as empty and stays null in the output. Invalid UTF-8 is replaced with U+FFFD.
* *Corpus order* is by ``doc_id``, nulls last. Different texts with the same id are ordered by a hash of the text.
* Rows with the same ``doc_id`` and ``text`` are duplicates of one document, and each gets that document's result.
* Other columns pass through unchanged, unless overwritten by a result column with the same name.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with the tasks, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
