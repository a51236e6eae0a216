"""Operations that prepare text corpora for language-model training.

Their functions travel with the tasks that call them, so executors need Python and the
libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
