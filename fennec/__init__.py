"""fennec: lending and retail-sales analytics as Spark DataFrame jobs.

The package underwrites whole tables of vehicle-loan requests, reports on a
loan portfolio and reports on bicycle sales.  Every job is a plain function
from DataFrames to a DataFrame built from native Spark expressions, so
Catalyst can prune, push down and pipeline the work.

Layout:

* ``sources``    declared schemas, loading, key checks, sinks
* ``functions``  column helpers: the three rounding rules, exact sums, text
* ``operators``  reusable distributed building blocks (ordered running
                 totals, rank within a group, histograms, box statistics)
* ``plans``      the domain jobs: underwriting, review, memos, decision
                 analytics, portfolio reports, sales reports, data checks
* ``streaming``  Structured Streaming versions of underwriting and of the
                 monthly sales totals
* ``jobs``       one entry function per job taking ``(spark, base_dir)``
"""

__version__ = "0.1.0"
