"""Operators that prepare text corpora for language-model training.

Their Python functions travel to the executors with the job itself, so the
package has to be installed where the job is started only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
