"""Product analytics on Spark for an app with a news feed and a messenger.

Package layers, from lowest to highest:

* ``functions``: column expressions.
* ``operators``: lazy DataFrame-to-DataFrame transformations.
* ``sources``: validated readers and idempotent table writers.
* ``jobs`` and ``streaming``: entry points that read a source and write to a target.
* ``plans``: named, ready-to-run queries that take ``(spark, source)``.
"""

__version__ = "0.1.0"
