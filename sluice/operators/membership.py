"""Pick rows by the keys of another table where they are read, without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that mark the hashes of keys. They take 4 MB, however many keys there are.
BITS = 1 << 25


def likely_members(rows: DataFrame, named: DataFrame, key: str) -> DataFrame:
    """All rows whose ``key`` is in ``named``, and a few others.

    Every key of ``named`` sets one bit of a small broadcast table. Another row
    passes if its key's hash meets a bit that is set, so with a million keys
    one row in thirty does. Join the result with ``named`` where that matters.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    block, at = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = named.where(F.col(key).isNotNull()).groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(at).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    return rows.join(F.broadcast(marks), block == F.col("_block")).where(marked).drop("_block", "_marks")
