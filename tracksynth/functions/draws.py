"""Deterministic random draws as column expressions.

A draw is a pure function of (seed, salt, key columns): the first 32 bits
of ``md5('seed|salt|key...')`` scaled to [0, 1). The same row therefore
gets the same value on every run, under any partitioning and after task
retries or lost executors, and the values can be recomputed outside Spark
(the SQL spelling below gives identical numbers in DuckDB). A different
salt per use keeps draws of one row independent of each other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_SCALE = 4294967296.0  # 2**32


def _key(seed: int, salt: str, keys) -> Column:
    parts = [F.lit(str(seed)), F.lit(salt)] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    return F.concat_ws("|", *parts)


def uniform(salt: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """Uniform draw in [0, 1) keyed by ``keys`` (column names or Columns)."""
    hexed = F.substring(F.md5(_key(seed, salt, keys).cast("binary")), 1, 8)
    return F.conv(hexed, 16, 10).cast("bigint") / F.lit(_SCALE)


def normal(salt: str, *keys, mean: float = 0.0, sd: float = 1.0, seed: int = DEFAULT_SEED) -> Column:
    """Normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(salt + ":1", *keys, seed=seed)
    u2 = uniform(salt + ":2", *keys, seed=seed)
    z = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return z * F.lit(float(sd)) + F.lit(float(mean))


def clamped_normal(salt: str, *keys, mean: float, sd: float, lo: float, hi: float, seed: int = DEFAULT_SEED) -> Column:
    """Normal draw with values below ``lo`` set to ``lo`` and above ``hi`` to ``hi``."""
    x = normal(salt, *keys, mean=mean, sd=sd, seed=seed)
    return F.when(x < lo, F.lit(float(lo))).when(x > hi, F.lit(float(hi))).otherwise(x)


def hash_id(*keys, salt: str = "id", seed: int = DEFAULT_SEED) -> Column:
    """Stable 64-bit id of a key, of either sign (first 16 hex digits of md5)."""
    hexed = F.substring(F.md5(_key(seed, salt, keys).cast("binary")), 1, 16)
    return F.conv(hexed, 16, -10).cast("bigint")


# ---------------------------------------------------------------------------
# The same draws spelled in DuckDB SQL, used by the reference queries.


def _sql_key(seed: int, salt: str, keys) -> str:
    parts = [f"'{seed}'", f"'{salt}'"] + [f"CAST({k} AS VARCHAR)" for k in keys]
    return f"concat_ws('|', {', '.join(parts)})"


def sql_uniform(salt: str, *keys: str, seed: int = DEFAULT_SEED) -> str:
    return f"(('0x' || substr(md5({_sql_key(seed, salt, keys)}), 1, 8))::BIGINT / 4294967296.0)"


def sql_normal(salt: str, *keys: str, mean: float = 0.0, sd: float = 1.0, seed: int = DEFAULT_SEED) -> str:
    u1 = sql_uniform(salt + ":1", *keys, seed=seed)
    u2 = sql_uniform(salt + ":2", *keys, seed=seed)
    return f"(sqrt(-2.0 * ln(1.0 - {u1})) * cos({2.0 * math.pi!r} * {u2}) * {float(sd)!r} + {float(mean)!r})"


def sql_clamped_normal(salt: str, *keys: str, mean: float, sd: float, lo: float, hi: float, seed: int = DEFAULT_SEED) -> str:
    x = sql_normal(salt, *keys, mean=mean, sd=sd, seed=seed)
    return f"greatest({float(lo)!r}, least({float(hi)!r}, {x}))"


def sql_hash_id(*keys: str, salt: str = "id", seed: int = DEFAULT_SEED) -> str:
    md5 = f"md5({_sql_key(seed, salt, keys)})"
    high, low = f"('0x' || substr({md5}, 1, 8))::BIGINT", f"('0x' || substr({md5}, 9, 8))::BIGINT"
    return f"(({high} - CASE WHEN {high} >= 2147483648 THEN 4294967296 ELSE 0 END) * 4294967296 + {low})"
