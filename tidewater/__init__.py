"""tidewater: Spark-native feature engineering and model jobs.

The package turns raw taxi trips, mortgage loan histories, network flow logs,
packet captures and numeric point sets into features, labels, models and
metrics. Every job is a composition of DataFrame operations so that Catalyst
can prune, push down and plan it; Python runs only inside Arrow-batched tasks
where no built-in expression can state the work.

Subpackages
-----------
sources    readers and writers (parquet tables, delimited text, packet captures)
functions  column expressions (time parts, weekday, haversine, grids, dates)
operators  DataFrame -> DataFrame building blocks (cleaning, loans, flows, splits)
ml         model fitting, evaluation, exact DBSCAN and connected components
plans      the end-to-end jobs, one function per named query
streaming  incremental device-hour traffic over a flow-log stream
"""

__all__ = ["sources", "functions", "operators", "ml", "plans", "streaming"]
