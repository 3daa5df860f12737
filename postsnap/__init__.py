"""postsnap: snapshot tables of recent social-media posts, built on Spark.

Reads posts from a file archive, a search client or raw response pages,
keeps each requested author's last seven days (newest version of each
post), normalizes text and times, types rows by a sink schema document and
replaces, appends to or merges into sink tables through staged loads. Also
offers reports over the archive and streaming versions of the main jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (pandas UDFs, grouped maps, the
# fetch loop) are shipped by value, so executors need not install this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__version__ = "0.1.0"
