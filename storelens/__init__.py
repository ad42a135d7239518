"""storelens: multi-brand storefront traffic and sales analytics on Spark.

Session-grain traffic, order lines, landed catalog and report API responses
go in; daily and hourly marts of sessions, add-to-cart rate, conversion,
units and net sales by product, page type, path and campaign come out.

Sub-packages:

* ``functions``  column expressions (path keys, local time, exact rates, ...)
* ``sources``    readers of the raw tables and API pages, and the table sinks
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, marts, ...)
* ``plans``      end-to-end jobs (daily refresh, hourly rollup, backfills)
* ``streaming``  Structured Streaming refresh and live preview
"""

__version__ = "0.1.0"
