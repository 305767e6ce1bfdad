"""Salted joins for skewed data, where a few join keys account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.session import estimate_size_bytes
from starsift.sources.folders import create_literal_df

ROWS_PER_SALT = 100_000

# Cap the number of salted keys to bound the broadcast size. Each remaining key is joined without
# salting and accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

_HOT_KEY_SCHEMA = "_hot_key bigint, _salts int"
_BYTES_PER_KEY = 8


class Salting:
    """Detect a table's hot keys and assign each a salt count proportional to its row count.

    The constructor eagerly counts rows per key, or sums the ``weight`` column if the counts are
    precomputed. Counting is skipped for tables too small to fill one salt bucket. If there are no
    hot keys, joins use the regular unsalted plan.
    """

    def __init__(self, facts: DataFrame, key: str, weight: str = "1"):
        hot_keys = []
        if estimate_size_bytes(facts) > ROWS_PER_SALT * _BYTES_PER_KEY or weight != "1":
            hot_keys = (
                facts.groupBy(F.xxhash64(key).alias("_hot_key"))
                .agg(F.expr(f"int(ceil(sum({weight}) / {ROWS_PER_SALT})) AS _salts"))
                .filter("_salts > 1")
                .orderBy(F.desc("_salts"))
                .take(MAX_HOT_KEYS)
            )
        self._key = key
        self._hot = (
            create_literal_df(facts.sparkSession, _HOT_KEY_SCHEMA, hot_keys)
            if hot_keys
            else None
        )

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        salt_columns: Sequence[str],
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Perform an inner or left join on the key and any additional ``also_on`` columns.

        For a hot key, each ``facts`` row gets one salt from the hash of ``salt_columns``, and the
        ``lookup`` rows are replicated for every salt. A right join also works, but may therefore
        return unmatched copies of a hot key's ``lookup`` rows.
        """
        join_keys = [self._key, *also_on]
        if self._hot is None:
            return facts.join(lookup, join_keys, how)
        fact_salt_sql = f"int(pmod(xxhash64({', '.join(salt_columns)}), _salts))"
        lookup_salt_sql = "explode(sequence(0, _salts - 1))"
        facts = self._salted(facts, fact_salt_sql)
        lookup = self._salted(lookup, lookup_salt_sql)
        return facts.join(lookup, [*join_keys, "_salt"], how).drop("_salt")

    def _salted(self, df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.withColumn("_hot_key", F.xxhash64(self._key))
            .join(F.broadcast(self._hot), "_hot_key", "left")
            .fillna({"_salts": 1})
            .withColumn("_salt", F.expr(salt_sql))
            .drop("_hot_key", "_salts")
        )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join on ``key``, spreading the hot keys of ``facts`` across tasks."""
    return Salting(facts, key).join(facts, lookup, salt_columns, how)
