"""Review, news and social-post sentiment analytics on Spark.

Subpackages:

- ``functions``: Column functions (text cleaning, dates, sentiment labels).
- ``sources``: declared input schemas, landed-response parsers, readers and writers.
- ``operators``: DataFrame-to-DataFrame building blocks (trends, metrics, dedup, topics, retrieval).
- ``plans``: jobs that read the input tables and run a whole flow.
- ``streaming``: Structured Streaming versions of the feed and alert jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code with each Python UDF by value, so executors run the
# model and parsing helpers without the package being installed on them.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
