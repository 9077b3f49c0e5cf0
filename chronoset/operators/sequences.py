"""Reshaping between flat instances and nested, time-ordered sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoset.operators.ranking import dense_positions


def assemble_sequences(instances: DataFrame, all_ids: DataFrame | None = None,
                       with_inst_id: bool = False) -> DataFrame:
    """Merge instances into one list per sequence, ordered by (t_start, event, t_end).

    Nulls sort first and NaN after every number; equal instances all stay. With
    ``with_inst_id`` the list also carries ``inst_id`` as the last sort key. ``all_ids``
    (one column ``seq_id``) adds sequences without instances, with an empty list.
    """
    fields = ["t_start", "event", "t_end"] + (["inst_id"] if with_inst_id else [])
    out_fields = (["inst_id"] if with_inst_id else []) + ["event", "t_start", "t_end"]
    lists = instances.groupBy("seq_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_sorted"))
    lists = lists.select("seq_id", F.transform("_sorted", lambda x: F.struct(*[x[f].alias(f) for f in out_fields])).alias("instances"))
    if all_ids is not None:
        empty = F.array().cast(lists.schema["instances"].dataType)
        lists = all_ids.select("seq_id").join(lists, "seq_id", "left").select(
            "seq_id", F.coalesce(F.col("instances"), empty).alias("instances"))
    return lists


def sort_instances(instances: DataFrame) -> DataFrame:
    """Total ascending order by (event, seq_id, t_start, t_end), numbered from 1.

    The numbering is computed from range partitions, not a single-task window.
    """
    cols = ["event", "seq_id", "t_start", "t_end"]
    return dense_positions(instances.select(*cols), cols, out="pos", start=1).select("pos", *cols)
