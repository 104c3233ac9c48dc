"""Deterministic, hash-based pseudorandom values.

Each value depends only on its namespace, the seed and the row's key. It is therefore stable under reordering,
repartitioning and task retries, and values in different namespaces are independent for the same seed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

from credit_signals.functions.columns import ColumnOrName, as_column

SEED = 42


def keyed_digest(namespace: str, seed: int, key: ColumnOrName) -> Column:
    """Return the hex MD5 digest of ``namespace:seed:key``. Sorting by it puts the keys in pseudorandom order."""
    return md5(concat(lit(f"{namespace}:{seed}:"), as_column(key).cast("string")))


def keyed_uniform(namespace: str, seed: int, key: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1), derived from the first 32 bits of the digest."""
    return (
        conv(substring(keyed_digest(namespace, seed, key), 1, 8), 16, 10).cast("long")
        / 2**32
    )
