"""Preparation of language-model training data: filtering, deduplication and tokenization.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless
its docstring says otherwise:

- Null text is treated as empty, and text is never truncated.
- Invalid UTF-8 bytes are read as the replacement character U+FFFD.
- A report has one row per input row, and empty input produces an empty report.
- Rows with the same id and the same text are one document, and each gets that document's result.
- Where order matters, null ids sort last, and texts that share an id are ordered by text hash.
- Other columns may have any name or value. Reports omit them and filters pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
