"""Deterministic customer rows for load tests: ``spark.range`` and hashing, no Python per row.

Every value is a function of (seed, id), so any slice of ids can be generated on any executor
and a rerun gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Invented name syllables and street words the generator combines.
SYLLABLES = ["ka", "ren", "mi", "tor", "sa", "vel", "lo", "dun", "ari", "bex", "cor", "ena"]
STREETS = ["Oak", "Mill", "Harbor", "Cedar", "Lake", "Hill", "Park", "River"]
STREET_KINDS = ["St", "Ave", "Rd", "Way", "Lane", "Row"]
TOWNS = ["Ashford", "Brayton", "Coldby", "Dunmere", "Elston", "Farrow"]
DAYS_BACK = 5 * 365  # join dates fall within five years before the as-of date


def _pick(words: list[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (F.pmod(h, F.lit(len(words))) + 1).cast("int"))


def generate_customers(
    spark: SparkSession, n: int, seed: int = 0, as_of: str = "2026-12-31", partitions: int | None = None
) -> DataFrame:
    """``n`` customers with ids 1..n: a two-part name, a join date within five years before
    ``as_of``, ``updated_at`` between the join date and ``as_of``, and a one-line address."""
    ids = spark.range(1, n + 1, numPartitions=partitions)

    def h(k: int) -> Column:
        return F.xxhash64(F.col("id"), F.lit(seed), F.lit(k))

    name = F.concat(
        F.initcap(F.concat(_pick(SYLLABLES, h(1)), _pick(SYLLABLES, h(2)))),
        F.lit(" "),
        F.initcap(F.concat(_pick(SYLLABLES, h(3)), _pick(SYLLABLES, h(4)), _pick(SYLLABLES, h(5)))),
    )
    end = F.to_date(F.lit(as_of))
    joined = F.date_sub(end, F.pmod(h(6), F.lit(DAYS_BACK)).cast("int"))
    span_seconds = (F.datediff(end, joined) + 1).cast("long") * F.lit(86_400)
    updated = F.timestamp_add(
        "MICROSECOND", F.pmod(h(7), span_seconds * F.lit(1_000_000)), joined.cast("timestamp_ntz")
    )
    address = F.concat_ws(
        " ",
        (F.pmod(h(8), F.lit(9_900)) + 100).cast("string"),
        _pick(STREETS, h(9)),
        F.concat(_pick(STREET_KINDS, h(10)), F.lit(",")),
        _pick(TOWNS, h(11)),
    )
    return ids.select(
        F.col("id"),
        name.alias("name"),
        joined.alias("date_of_joining"),
        updated.alias("updated_at"),
        address.alias("address"),
    )
