"""Query entry points: each takes a SparkSession and the source directory and returns a DataFrame.

Queries that persist data write to a new scratch warehouse. Each module has a companion `*_sql`
module with equivalent DuckDB SQL, which the tests use as a reference.
"""
