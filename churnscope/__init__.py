"""Subscriber churn and revenue-at-risk analytics on Spark.

The package turns a raw subscriber extract into the tables a retention team
uses: headline churn and recurring-revenue KPIs, churn by tenure and by
single factors, combined-segment rankings, projected revenue at risk,
chi-square significance checks, retention-campaign ROI, data-quality
reports, a multivariate churn model, and incremental / streaming upkeep of
the same marts.

Layout:

* ``sources``   - declared-schema readers, cleaning, table and CSV sinks
* ``functions`` - column expressions (rounding, safe ratios, buckets, labels)
* ``operators`` - DataFrame -> DataFrame analytics
* ``plans``     - jobs that read the tables from a folder and run operators
* ``streaming`` - Structured Streaming versions of the running marts
"""

__version__ = "0.1.0"
