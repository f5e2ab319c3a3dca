"""Training-data preparation: filtering, deduplication, mixing and packing of
text corpora for language models.

Functions that run inside Spark tasks travel with the tasks, so executors need
numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
