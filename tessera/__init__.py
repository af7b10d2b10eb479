"""Tessera: Spark-native analytics for panels of daily asset prices.

The package turns raw per-asset price files and a monthly benchmark into
monthly statistics: per-series correlation with the benchmark, outlier-trimmed
return distributions and rebased equal-weight indices.  Every step is a
``DataFrame -> DataFrame`` function built from Spark's built-in expressions, so
Catalyst plans, prunes and pushes down the whole job.

Sub-packages:

``functions``  column expressions (text fields, number and date parsing, months)
``sources``    readers and writers (raw line folders, tables, CSV/TSV sinks)
``operators``  relational building blocks (resampling, changes, correlation,
               quantiles, indices, data-quality profiles)
``plans``      end-to-end jobs that compose the operators
``streaming``  incremental and Structured Streaming versions of the jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
