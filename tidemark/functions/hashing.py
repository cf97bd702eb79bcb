"""Hash columns the loads rely on.

Spark's ``xxhash64`` and ``hash`` skip NULL arguments, so ``('a', NULL)`` and
``(NULL, 'a')`` would hash alike.  :func:`row_hash` adds a NULL flag per value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(cols: Sequence[str]) -> Column:
    """64-bit hash of the named columns (sorted by name), NULL-aware.

    An empty list hashes the empty string, so tables without a class of
    columns still get a constant checksum.
    """
    names = sorted(cols)
    if not names:
        return F.xxhash64(F.lit(""))
    args: list[Column] = []
    for n in names:
        args.append(F.col(n))
        args.append(F.col(n).isNull())
    return F.xxhash64(*args)


def md5_prefix_number(c: Column, hex_digits: int) -> Column:
    """The first ``hex_digits`` hex digits of the MD5 of the text, as a number."""
    return F.conv(F.substring(F.md5(c), 1, hex_digits), 16, 10).cast("bigint")


def portable_surrogate(c: Column) -> Column:
    """Non-negative 60-bit surrogate from the MD5 of the key text."""
    return md5_prefix_number(c, 15)


def xx64(c: Column) -> Column:
    """xxHash64, seed 42."""
    return F.xxhash64(c)


def murmur3_32(c: Column) -> Column:
    """MurmurHash3 x86 32-bit, seed 42."""
    return F.hash(c)
