"""End-to-end jobs.

Modules hold ``DataFrame``-level compositions of the operators and, for each
job, a function ``job(spark, data_dir, ...)`` that reads the tables of a data
folder (see :mod:`tessera.sources.tables`), runs the job and returns its
result as a ``DataFrame``.  Jobs that write files take an output folder and
default to one under the session's shared checkpoint folder.
"""
