"""Read and write a nested sequence database in any of its file layouts.

* ``named``      JSON lines ``{"seq_id": ..., "instances": [{"event": ..., ...}]}``
* ``positional`` text lines ``[[label, [start, end]], ...]``; the lines carry no ids, so
                 the reader numbers them densely by file and position
* ``parquet``    the nested table as parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.schemas import SEQUENCES
from chronoset.sources import json_lines

LAYOUTS = ("named", "positional", "parquet")


def load_sequences(spark: SparkSession, path: str, layout: str = "named") -> DataFrame:
    """The nested sequence table (seq_id, instances) stored at ``path`` in ``layout``.

    Positional lines that fail validation are left out (see ``json_lines.invalid_lines``
    for the quarantine); their ids are dense numbers in (file, position) order.
    """
    if layout == "named":
        return spark.read.schema(SEQUENCES).json(path)
    if layout == "parquet":
        return spark.read.schema(SEQUENCES).parquet(path)
    if layout == "positional":
        from chronoset.operators.ranking import dense_positions

        text = spark.read.text(path).select(
            F.input_file_name().alias("file_name"), F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("body"))
        numbered = dense_positions(text, ["file_name", "_pos"], out="line_id").drop("_pos")
        return json_lines.valid_sequences(numbered).select("seq_id", "instances")
    raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")


def write_sequences(sequences: DataFrame, path: str, layout: str = "named") -> None:
    """Write (seq_id, instances) to ``path`` in ``layout``, replacing that folder."""
    seqs = sequences.select("seq_id", "instances")
    if layout == "named":
        seqs.write.mode("overwrite").json(path)
    elif layout == "parquet":
        seqs.write.mode("overwrite").parquet(path)
    elif layout == "positional":
        json_lines.positional_lines(seqs).select("body").write.mode("overwrite").text(path)
    else:
        raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")
