"""Customer segmentation on Spark: build features from raw retail tables, then create and maintain segments."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
