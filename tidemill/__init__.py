"""tidemill: batch data-engineering jobs on Apache Spark.

Skew- and size-aware joins, upserts that rewrite only the files they touch,
versioned Parquet tables with compaction and clustering, sketches for sizing
and skew detection, and streaming ingestion, all on the DataFrame API.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python helpers that run inside tasks (mapInPandas, streaming state) are
# shipped to executors by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
