"""Ready-made queries over the stored tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir``
and returns a DataFrame. Constants ending in ``_SQL`` state the same result in plain SQL
over views named after the tables; the tests compare the two.
"""
