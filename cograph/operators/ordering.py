"""Global positions (1-based row numbers in a total order) without one-task windows.

``row_number()`` over a window with no partition moves every row into a single
task. Here the rows are range-partitioned on the order keys, sorted inside
each partition and tagged with ``monotonically_increasing_id`` (which carries
the partition index in its upper bits and the row index in its lower bits).
The tagged table is written once, so sampling and tagging are fixed; only the
per-partition row counts (one row per partition) reach the driver, and each
row's position is its partition's offset plus its index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.storage import materialize

_INDEX_BITS = 33
# Rows one task numbers at most; larger inputs are range-partitioned.
ROWS_PER_TASK = 1_000_000


def global_positions(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (break ties with a key), otherwise tied
    rows get an arbitrary but consistent sequence. ``rows``, when the caller
    knows the row count, sizes the range partitions to at most
    ``ROWS_PER_TASK`` rows each; an input within that bound is numbered by a
    single sorted task, with no sampling and no count pass.
    """
    spark = df.sparkSession
    if partitions is None and rows is not None:
        partitions = max(1, -(-rows // ROWS_PER_TASK))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n == 1:
        numbered = df.repartition(1).sortWithinPartitions(*order).withColumn(
            name, (F.monotonically_increasing_id() + 1).cast("long")
        )
        return materialize(numbered)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged)
    part = F.shiftright("_mid", _INDEX_BITS)
    counts = tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    offsets: dict[int, int] = {}
    running = 0
    for row in sorted(counts, key=lambda r: r["p"]):
        offsets[int(row["p"])] = running
        running += int(row["n"])
    if offsets:
        offset = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])[part]
    else:
        offset = F.lit(0)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return tagged.withColumn(name, (offset + index + 1).cast("long")).drop("_mid")


def counted_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """:func:`global_positions` after counting ``df``, so small tables take one task.

    Meant for inputs that are cheap to scan twice (written state tables).
    """
    return global_positions(df, order, name, rows=df.count())
