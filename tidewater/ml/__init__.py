"""Model fitting and evaluation on MLlib and DataFrames, exact DBSCAN and
connected components."""
