"""The jobs, one module per data domain; each job is a function of ``(spark, tables_dir)``."""
