"""Repeatable random draws computed from a hash of (seed, draw name, key).

A draw depends only on its inputs, never on partitioning, row order or task retries, so a
split or a synthetic column comes out the same on any cluster and in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 32: eight hex digits read as an unsigned integer, scaled into [0, 1).
_SCALE = 4294967296.0


def keyed_uniform(name: str, key: Column, seed: int = 42) -> Column:
    """u(name) = first eight hex digits of md5('<seed>:<name>:<key>') as an integer / 2**32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{name}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(_SCALE)


def keyed_uniform_sql(name: str, key_sql: str, seed: int = 42) -> str:
    """The same draw as a DuckDB expression over ``key_sql``."""
    return (
        f"(('0x' || substr(md5('{seed}:{name}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"
        f"::DOUBLE / 4294967296.0)"
    )
