"""Demographics from daily identity-certification snapshots, on Spark.

The package turns daily snapshots of certification records (which account
certified which identity on which device) into demographic tables: it filters
and deduplicates the records, derives birthday, age and gender with built-in
column expressions, links accounts to devices, finds the device labels a
training set lacks, reports data-quality counts and writes day-partitioned
outputs that are safe to rerun.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and
writers), ``operators`` (transforms, metrics, graph and sketch operators),
``plans`` (the daily job, its variants and reports) and ``streaming``
(the same work over a stream of records).
"""
