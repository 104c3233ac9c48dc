"""Entry points that run each job against a directory of the bank's tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. ``tables`` describes the
directory layout and defines the default reporting dates. Jobs write to a new working directory, so a
query never modifies its input. ``sql`` provides reference implementations of most queries in plain
DuckDB SQL, which the tests compare results against.
"""
