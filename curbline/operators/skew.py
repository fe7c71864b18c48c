"""Hot key salting for skewed shuffle joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from curbline.functions.names import quoted
from curbline.operators.aggregates import count_by
from curbline.workspace import checkpoint_with_total

# With N splits, each salted key gets at most about 1/N of the rows. At most N keys are hot, bounding the broadcast.
_TARGET_KEY_SPLITS = 1000


class HotKeySalter:
    """Salt the hash keys that are frequent in ``sample``, a single-column sample of the large side of a join.

    Each hot key is split into salted keys in proportion to its frequency. Rows on the large side get one salted key,
    and rows on the small side are replicated to all of them. The sample affects only partitioning, not the join result.
    """

    def __init__(self, sample: DataFrame):
        counts, total = checkpoint_with_total(
            count_by(sample.toDF("_hot"), ["_hot"]), "n"
        )
        salt_counts = counts.selectExpr(
            "_hot", f"ceil(n * {_TARGET_KEY_SPLITS} / {total or 1}) AS _ways"
        )
        self._ways = broadcast(salt_counts.filter("_ways > 1"))

    def scatter(self, large_df: DataFrame, key: str, salt_col: str) -> DataFrame:
        """Salt hot keys using the integer column ``salt_col``, which must be deterministic across task retries."""
        salt_sql = f"coalesce(pmod({quoted(salt_col)}, _ways), 0)"
        return self._rekeyed(
            self._with_ways(large_df, key).selectExpr("*", f"{salt_sql} AS _way"), key
        )

    def replicate(self, small_df: DataFrame, key: str) -> DataFrame:
        """Replicate the rows of each hot key for every salt value that :meth:`scatter` can assign to it."""
        salt_sql = "explode(sequence(0, coalesce(_ways, 1) - 1))"
        return self._rekeyed(
            self._with_ways(small_df, key).selectExpr("*", f"{salt_sql} AS _way"), key
        )

    def _with_ways(self, df: DataFrame, key: str) -> DataFrame:
        return df.join(self._ways, expr(f"_hot = {quoted(key)}"), "left")

    @staticmethod
    def _rekeyed(df: DataFrame, key: str) -> DataFrame:
        return df.withColumn(key, expr(f"xxhash64({quoted(key)}, _way)")).drop(
            "_hot", "_ways", "_way"
        )
