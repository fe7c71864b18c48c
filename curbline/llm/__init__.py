"""Prepare a text corpus for language-model training: filter, deduplicate, redact, score, mix, pack and write it.

Nothing else in the library depends on this package. It is pickled by value, so it need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
