"""Text-corpus operators: filtering, deduplication, scoring, tokenising and mixing of documents.

Each module holds one operator on DataFrames with its own options; ``bookflow.llm.jobs``
applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
