"""Reproducible random draws from a seed and a row id.

Each draw hashes ``(seed, salt, row id)`` with xxhash64, so a row gets the same
values however the work is split into partitions (``F.rand`` would change with
the partitioning).  Different salts give independent draws for one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 2 ** 32
TWO_53 = 2 ** 53


def _hash(seed: int, salt: int, row_id: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), row_id)


def uniform_u32(seed: int, salt: int, row_id: Column) -> Column:
    """An integer uniform on ``[0, 2**32)``, as bigint."""
    return F.pmod(_hash(seed, salt, row_id), F.lit(TWO_32))


def unit_open(seed: int, salt: int, row_id: Column) -> Column:
    """A double uniform on ``(0, 1]`` with 53 random bits."""
    return (F.pmod(_hash(seed, salt, row_id), F.lit(TWO_53)) + F.lit(1)).cast("double") / TWO_53


def normal(seed: int, salt: int, row_id: Column, mean: float, sd: float) -> Column:
    """A normal draw (Box-Muller over two independent uniforms)."""
    u1 = unit_open(seed, salt, row_id)
    u2 = unit_open(seed, salt + 1, row_id)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def uuid_v4(seed: int, salt: int, row_id: Column) -> Column:
    """A random version-4 UUID in canonical lower-case form: the 128 bits of
    the MD5 digest of (seed, salt, row id), with the version nibble set to 4
    and the variant bits to 10 (the 17th hex digit mapped onto 8, 9, a, b)."""
    h = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), row_id.cast("string")))
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"),
                    F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3),
                    F.lit("-"), F.substring(h, 21, 12))
