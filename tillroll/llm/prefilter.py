"""Drop most rows without a partner before a join shuffles them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 2 MB for any number of keys. With very many keys it lets more rows pass.
BITS = 1 << 24


def likely_rows(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` may be among ``keys``: all that are, and few others.

    A bit per hashed key decides. Follow with a join, which decides exactly.
    """
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(BITS))
    parts = keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    bits = np.zeros(BITS // 8 + 4096, np.uint8)
    for part, found in parts.collect():  # at most BITS / 32768 rows of 4 kB
        bits[part * 4096 : part * 4096 + len(found)] |= np.frombuffer(found, np.uint8)
    sent = rows.sparkSession.sparkContext.broadcast(bits)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            # Bucket numbers begin at 1 for the value 1; value 0 alone is in bucket 0.
            value = batch["_slot"].to_numpy()
            part, bit = (value - 1) // 32768 + 1, (value - 1) % 32768
            part, bit = np.where(value > 0, part, 0), np.where(value > 0, bit, 0)
            hit = (sent.value[part * 4096 + bit // 8] >> (bit % 8).astype(np.uint8)) & 1
            yield batch.drop_columns(["_slot"]).filter(pa.array(hit.astype(bool)))

    return rows.withColumn("_slot", slot).mapInArrow(run, rows.schema)
