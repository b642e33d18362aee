"""Join strategies for a small side against a large, possibly skewed side.

The small side is broadcast only after its row count has been measured
against ``BROADCAST_ROW_LIMIT``. Above the limit both sides are shuffled, and
keys measured to be hot are salted: the small side's rows of such a key are
replicated over ``salts`` buckets and each large-side row picks one of them, so
a key holding a third of the large side still spreads over ``salts`` tasks. Rows
of all other keys are sent once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal import config
from caudal.config import materialize, run_dir


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """True when ``df`` has at most ``limit`` rows (counted, never assumed).

    ``limit`` defaults to ``caudal.config.BROADCAST_ROW_LIMIT``.
    """
    limit = config.BROADCAST_ROW_LIMIT if limit is None else limit
    if limit < 0:
        return False
    return df.limit(limit + 1).count() <= limit


def salted_join(big: DataFrame, small: DataFrame, on: list[str], spread_by: list[str],
                salts: int, how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` with the large side's hot keys spread by a hash of ``spread_by``.

    Every large-side row meets all small-side rows of its key in its own salt
    bucket, so inner, left outer, semi and anti joins keep their meaning.
    """
    hot = F.broadcast(hot_keys(big, on, salts).withColumn("_hot", F.lit(True)))  # fewer than ``salts`` rows
    bucket = F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int")
    unmatched = reduce(or_, (F.col(c).isNull() for c in on))  # null keys match nothing, so any bucket will do
    b = big.join(hot, on, "left").withColumn("_salt", F.when(F.col("_hot") | unmatched, bucket).otherwise(0)).drop("_hot")
    buckets = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    s = small.join(hot, on, "left").withColumn("_salt", F.explode(buckets)).drop("_hot")
    return b.join(s, [*on, "_salt"], how).drop("_salt")


def hot_keys(df: DataFrame, on: list[str], tasks: int) -> DataFrame:
    """The keys that hold more than one in ``tasks`` of all rows; there are fewer than ``tasks``."""
    counts = materialize(df.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")), run_dir(df.sparkSession, "key-counts"))
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    return counts.where(F.col("_rows") * tasks > total).select(*on)


def small_side_join(big: DataFrame, small: DataFrame, on: list[str], spread_by: list[str],
                    how: str = "inner", limit: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``: broadcast when ``small`` is proven small, else salted.

    A negative ``limit`` skips the check and always salts.
    """
    if fits_broadcast(small, limit):
        return big.join(F.broadcast(small), on, how)
    salts = max(2, int(big.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return salted_join(big, small, on, spread_by, salts, how)
