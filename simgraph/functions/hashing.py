"""A portable 32-bit hash, the same in every engine and every run.

``h32(seed, key)`` reads the first 8 hexadecimal digits of the MD5 digest of
the UTF-8 text ``'<seed>:<key>'`` as an unsigned number.  Unlike Python's
salted ``hash``, it gives the same answer on every executor, in every run and
in SQL engines with an ``md5`` function, so samples and buckets can be
reproduced and tested.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def h32(seed: int | str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def sampled(key: Column, fraction: float = 0.05, seed: int = 42) -> Column:
    """True for the keys kept by a reproducible Bernoulli sample.

    A key is kept when ``h32(seed, key) < fraction * 2**32``, compared exactly;
    a null key counts as the empty string.  Rows that share a key are kept or
    dropped together.
    """
    bound = Decimal(str(fraction)) * (2**32)
    return h32(seed, F.coalesce(key, F.lit(""))) < F.lit(bound)
