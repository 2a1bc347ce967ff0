"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

- ``docs`` requires an integer ``doc_id`` column and a ``text`` column. Other columns pass through
  regardless of name, except that a column added by the operator replaces one of the same name.
- Words are delimited by spaces and the characters U+0009 to U+000D. Null text contains no words.
- Null and duplicate ids are allowed, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
