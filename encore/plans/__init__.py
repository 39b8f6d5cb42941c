"""Jobs: each reads tables from a folder and returns a result DataFrame.

Every job takes ``(spark, tables_dir)`` so a scheduler can run it against any
copy of the tables; keyword arguments carry the job's parameters.
"""
