"""Corpus preparation for language-model training: filter, deduplicate, anonymise, mix and pack.

Each module provides one DataFrame-to-DataFrame operator. Documents have an integer `doc_id` and
a `text`. Multi-step operators store intermediate results as tables under `spark.checkpoint.dir`,
so losing an executor only requires recomputing the current step.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
