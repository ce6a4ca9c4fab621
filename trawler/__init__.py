"""trawler: harvest point-of-interest (POI) records from link lists with Spark.

The library turns tables of link files into structured POI detail rows:

* ``trawler.sources``   read link files, their rows, and earlier progress;
* ``trawler.functions`` column expressions: whitespace and NA rules, URLs,
  CSV fields, UTF-8 decoding, HTML repair and XPath extraction;
* ``trawler.operators`` fetching with retries, extraction, sketches,
  deduplication, clustering and models;
* ``trawler.plans``     whole jobs: harvest, resume, retry, upsert, reports;
* ``trawler.sinks``     keyed tables and spreadsheet-friendly CSV export;
* ``trawler.streaming`` the same work as Structured Streaming queries.

Every step is a DataFrame transformation planned by Catalyst; Python runs
inside tasks only for HTML repair and real HTTP requests.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside tasks (HTML repair, sketches, user functions)
# are shipped with the task, so executors need no installed copy of the
# package. Installing it on executors (or --py-files) works as well.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
