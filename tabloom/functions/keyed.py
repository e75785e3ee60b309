"""Random draws that are a pure function of a row's key.

A draw ``u(p, k)`` is the first 32 bits of MD5 over the text ``seed|p|k``,
offset by one half and scaled into (0, 1). Because it depends only on the key,
it is the same on every retry, repartitioning or re-run, which makes samples,
splits and imputations reproducible on a cluster that may lose executors.
The same formula in SQL gives an exact oracle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


# Keys of rows that have no key of their own, read straight from a file scan: the file's
# name and the row's position in it, however the scan is split into tasks.
ROW_PLACE = ("_metadata.file_name", "_metadata.row_index")


def keyed_uniform(purpose: Column | str, *keys: Column | str, seed: int = 42) -> Column:
    """u in (0, 1): (int(first 8 hex digits of md5('seed|purpose|k1|k2...')) + 0.5) / 2^32.

    Keys are cast to strings (integers in decimal). ``purpose`` is text, or a column
    of text where rows draw for different purposes.
    """
    parts = [F.lit(str(seed)), F.lit(purpose) if isinstance(purpose, str) else purpose] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws("|", *parts))
    word = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (word.cast("double") + F.lit(0.5)) / F.lit(_TWO_32)


def keyed_gaussian(
    purpose: str, *keys: Column | str, seed: int = 42, std: float = 1.0
) -> Column:
    """N(0, std^2) by Box-Muller from two keyed uniforms."""
    u1 = keyed_uniform(f"{purpose}:1", *keys, seed=seed)
    u2 = keyed_uniform(f"{purpose}:2", *keys, seed=seed)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2) * F.lit(std)
