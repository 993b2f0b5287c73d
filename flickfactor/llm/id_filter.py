"""Keep the rows of a few ids without shuffling all texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26


def likely_rows(rows: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """The rows whose `key` is in `ids`, and few others.

    The ids set bits of a bitmap of fixed size, 8 MB at most, which every task
    gets whatever the size of the tables. A join on the key still has to follow,
    but it only shuffles what the bitmap let through.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bitmaps = (ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    return (rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col("_bucket"))
            .where(is_set).select(*rows.columns))
