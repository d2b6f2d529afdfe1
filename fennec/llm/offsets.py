"""Running sums within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def running_sums(rows: DataFrame, groups: list[str], order: list[str], sums: dict[str, str], parts: int = PARTS) -> DataFrame:
    """Add, for each ``name: column`` in ``sums``, the column's sum over the rows before this one in its group.

    Rows stand in a pseudorandom order that depends only on the columns
    ``order``, which must tell the rows of a group apart.  Each group is dealt
    into ``parts`` parts by a hash; one window runs inside the parts and one over
    their totals, so no task needs a whole group.  ``groups`` must not be null.
    """
    dealt = rows.withColumn("_hash", F.xxhash64(*order)).withColumn("_part", F.pmod("_hash", F.lit(parts)))
    totals = dealt.groupBy(*groups, "_part").agg(*(F.sum(c).alias(f"_total_{name}") for name, c in sums.items()))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*groups, "_part", *(F.coalesce(F.sum(f"_total_{name}").over(earlier), F.lit(0)).alias(f"_base_{name}") for name in sums))
    before = Window.partitionBy(*groups, "_part").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    inside = dealt.withColumns({f"_in_{name}": F.coalesce(F.sum(c).over(before), F.lit(0)) for name, c in sums.items()})
    joined = inside.join(bases, [*groups, "_part"])
    return joined.select(*(F.col(c) for c in rows.columns if c not in sums), *((F.col(f"_base_{name}") + F.col(f"_in_{name}")).alias(name) for name in sums))
