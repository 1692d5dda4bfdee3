"""Entry points that run each job against a *data folder* and return the result as a DataFrame.

A data folder holds Parquet snapshots, ``<name>.parquet``, of a deployment:

- ``source_files``, ``partner_files``: the main and trading partner drop folders, one row per file;
- ``costs``, ``country_table``, ``customer_table``, ``fx_table``, ``salesdata``: the catalog tables;
- ``sales_staging``: raw sales records, split into fields but not yet typed;
- ``warehouse_sales``: the warehouse's sales table after previous loads.

A warehouse folder also works for reports that read only the five declared tables.

Every query takes ``(spark, data_dir)`` and never modifies the data folder. Anything it lands, catalogs
or loads is written to new folders under ``spark.checkpoint.dir``, so it is a safe dry run of the job.
Each ``*_sql`` module defines its sibling's expected results in DuckDB SQL, and the tests compare the two.
"""
