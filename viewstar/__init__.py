"""viewstar: a product-view clickstream warehouse on PySpark.

Product-view events arrive as JSON records on a message topic (or as landed
files).  viewstar decodes them, rejects what cannot be loaded, derives each
view's country, referrer host, browser, operating system, day and hour with
native Spark expressions, keeps a star schema of six dimensions and three
facts current in batch or with Structured Streaming, and answers the reports
and audits a web shop asks of that data.

Sub-packages:

* ``sources``   -- reading records, the country lookup and warehouse tables.
* ``functions`` -- column expressions: URL hosts, local time, user agents, ids.
* ``operators`` -- DataFrame -> DataFrame building blocks and reports.
* ``plans``     -- whole jobs: warehouse loads, maintenance, the job catalog.
* ``streaming`` -- the continuous versions of the loads and live reports.
"""

__version__ = "0.1.0"
