"""Joins that hold up when one key has a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks over which the rows of one key are spread at least; adaptive execution splits further.
SALTS = 8


def spread_join(rows: DataFrame, facts: DataFrame, keys: Sequence[str], by: Sequence[str],
                how: str = "inner", salts: int = SALTS) -> DataFrame:
    """Join many ``rows`` per key to the one row, or the few, that ``facts`` has for it.

    Rows of a hot key are dealt over ``salts`` tasks by a hash of the columns ``by``; ``facts``
    is copied once per salt. ``how`` is ``inner``, ``left`` or ``left_semi``. A NULL key matches
    nothing, as in any equi-join.

    Spark judges the copies by the size of the table they are made from and may broadcast them,
    which gathers them all on the driver. Give ``facts`` the hint ``merge`` where they grow with
    the data.
    """
    salt = F.pmod(F.xxhash64(*by), F.lit(salts)).cast("int")
    copies = facts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("_salt", salt).join(copies, [*keys, "_salt"], how).drop("_salt")
