"""The shop's jobs: medallion models, zones, fraud rules, history, CDC, quality and exploration.

Each module offers functions over DataFrames plus, for each job, an entry function of
``(spark, tables_dir)`` that reads the source tables from ``tables_dir`` and runs it.
Jobs that write take a fresh folder under the session's shared checkpoint folder.
"""
