"""Deterministic, hash-based random numbers.

Each draw is a hash of its key, so it is independent of partitioning, cluster size and task
retries. Adding symbols, paths or days never changes existing draws.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    floor,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42

_HEX_DIGITS = 13  # 52 bits, exactly representable as a double even after adding 0.5


def keyed_uniform(
    seed: Column | int, namespace: str, *key_cols: Column | str
) -> Column:
    """Return a uniform draw in (0, 1) derived from the MD5 digest of `seed|namespace|key_cols...`."""
    digest = md5(concat_ws("|", lit(seed), lit(namespace), *key_cols))
    bits = conv(substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long")
    return (bits + 0.5) / float(16**_HEX_DIGITS)


def uniform_rank(u: Column, count: Column | int) -> Column:
    """Map a uniform draw to a uniformly distributed rank from 1 to `count`."""
    return floor(u * count) + 1


def daily_uniform(seed: Column | int, day: Column | str = "day_no") -> Column:
    """Return the uniform draw for the step from `day` to the next day, keyed by `symbol` and `path_no`."""
    return keyed_uniform(seed, "draw", "symbol", "path_no", day)


def sample_path_rank(
    seed: Column | int,
    account: Column | str,
    trial: Column | int,
    n_paths: Column | int,
) -> Column:
    """Sample a path rank for the given account and trial and the row's `symbol`."""
    return uniform_rank(
        keyed_uniform(seed, "pick", account, lit(trial), "symbol"), n_paths
    )


def generator_seed(seed: int, *key_cols: str) -> Column:
    """Derive a non-negative per-row seed for computations that need many draws from a NumPy generator."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("long"), *key_cols), 1)
