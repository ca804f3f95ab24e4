"""Set-at-a-time retail engine for an online tire shop, built on PySpark.

Every operator takes whole DataFrames (the shop tables plus a table or
stream of requests) and answers for every customer at once.  Modules:

* ``tirelake.sources``   typed scans, request parsing, committed writes
* ``tirelake.functions`` column expressions shared by operators (CPF, money, status)
* ``tirelake.operators`` catalog, customers, carts, checkout, orders, exchanges, reports
* ``tirelake.plans``     jobs of ``(spark, data_dir)`` that read tables and run operators
* ``tirelake.streaming`` Structured Streaming forms of the stateful rules
"""

__all__ = ["session"]
