"""Loan pipeline jobs, which take storage locations, and queries, which take ``(spark, data_dir)``.

Queries that write output also take ``output_dir``, which defaults to a new directory in shared storage.
Where a query can be expressed in plain SQL, its reference SQL is in the adjacent ``*_sql`` module.
"""
