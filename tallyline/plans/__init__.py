"""The jobs: each module holds DataFrame functions, a ``*_job(spark, tables_dir)``
entry per job that reads the landed tables, file writers, and reference SQL."""
