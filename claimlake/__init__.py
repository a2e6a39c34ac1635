"""claimlake: insurance policy-sales and claims analytics on Apache Spark.

The package turns nested policy-sale records into bronze, silver and gold
tables and a set of customer, revenue, claim and data-quality reports.  Every
job is expressed with the Spark DataFrame API so that Catalyst plans it and
the work scales out with the cluster.

Layout:

* ``schema``      declared input schema and the column orders of each layer
* ``sources``     readers and writers (parquet tables, JSON, CSV, JDBC, feed)
* ``functions``   column expressions (date layouts, text normalisation, digests)
* ``operators``   DataFrame -> DataFrame building blocks (flatten, explode, ...)
* ``plans``       the layers and reports, each as a job of ``(spark, root)``
* ``streaming``   Structured Streaming jobs over the inbound sale feed
"""

__all__ = ["schema"]
