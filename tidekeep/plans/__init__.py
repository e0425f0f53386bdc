"""Whole jobs over a data set of Parquet tables.

Each job function takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per table, and returns a DataFrame.  Jobs that change
tables write them through a :class:`~tidekeep.sources.store.TableStore` in a
fresh folder under the cluster's shared checkpoint folder; the data set itself
is only read.
"""
