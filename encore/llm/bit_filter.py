"""A filter of fixed size that tells most values that aren't in a table.

A value's hash picks one bit. Tasks use the filter to leave out rows before a
join that would drop them anyway, so only the rest are shuffled. Its size never
grows; over much larger tables it lets more rows through to the join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 22


def build(rows: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of 64-bit integers that are spread evenly.
    ``BITS / 64`` rows at most come to the driver."""
    part = F.expr(f"cast(shiftright(`{column}` & {BITS - 1}, 6) as int)").alias("part")
    parts = rows.groupBy(part).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")).alias("bits")).toArrow()
    known = np.zeros(BITS >> 6, dtype=np.int64)
    known[parts.column("part").to_numpy()] = parts.column("bits").to_numpy()
    return known.view(np.uint64)


def may_have(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False for each of ``values`` that is certainly not in the filter."""
    bit = values.view(np.uint64) & np.uint64(BITS - 1)
    return (known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
