"""Prebuilt jobs for the payment wallet Data Vault defined in ``wallet``.

Each job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept
``out_dir``, which defaults to a new directory in the cluster's scratch space. No job modifies ``data_dir``.

Each ``*_sql`` module defines the expected output of the corresponding jobs in DuckDB SQL, for use in tests only.
"""
