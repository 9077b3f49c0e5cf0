"""Dense, order-preserving numbering without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def dense_positions(
    df: DataFrame, key, out: str = "pos", start: int = 0, num_partitions: int | None = None
) -> DataFrame:
    """Add ``out`` = ``start`` + number of rows before it in ascending ``key`` order.

    ``key`` is a column name or a list of them (ascending, nulls first, NaN last). Rows
    equal in every key column take consecutive positions in some order; for other rows the
    numbering is exact and repeatable.

    A global ``row_number()`` would sort every row in one task. Instead the rows are range
    partitioned on ``key`` and sorted inside each partition; a row's place is its record
    number inside its partition plus the sizes of all earlier partitions. Those sizes form a
    table with one row per partition, so broadcasting it is safe at any data size. The
    partitioned rows are written once, because a second range partitioning could cut elsewhere.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [key] if isinstance(key, str) else list(key)
    ranged = (
        df.repartitionByRange(n, *[F.col(k) for k in keys])
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    ranged = write_table(ranged, fresh_dir(spark, "positions"))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.lit(start) + F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_mid", "_part", "_local", "_offset")
    )
