"""Named queries. Each takes a SparkSession and the directory containing the input tables.

Queries that publish tables also accept ``output``, which defaults to scratch space. Each module's
``<module>_sql`` counterpart defines equivalent DuckDB SQL that the tests use as a reference.
"""
