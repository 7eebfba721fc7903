"""Operators for preparing language-model training data: duplicates, quality, toxicity, licences,
main text of web pages, tokens and packing.

Code that runs on the executors is shipped with the job, so workers need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
