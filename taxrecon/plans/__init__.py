"""The analyses as jobs over a folder of tables.

Each public job takes ``(spark, tables_dir)`` and returns a DataFrame; the
``*_SQL`` constants beside them state the same result in plain SQL over the
same tables, for cross-checking with another engine.
"""
