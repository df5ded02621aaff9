"""tally: Spark-native batch and streaming analytics for three kinds of data.

* packed unsigned 32-bit integer files (scan, write, exact and approximate statistics),
* exchange trades (archive ingest, partitioned storage, OHLCV candles, per-side VWAP bars,
  data-quality checks),
* multi-line article dumps (article reassembly and word statistics for Russian and Latin text).

Every operator is a lazy ``DataFrame -> DataFrame`` or ``Column -> Column`` function.  Operators
never create a session, print or collect data; jobs in :mod:`tally.plans` add the writes.

Functions that run Python on executors (packed decoding, ZIP reading, HTTP fetches, the packed
file writer) live in this package; the package is registered for pickling by value so that
executors do not need it installed.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

__version__ = "0.1.0"

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
