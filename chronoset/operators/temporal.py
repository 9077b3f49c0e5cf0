"""Temporal relations between labelled intervals within a sequence.

Only well-formed intervals take part (both ends present, not NaN, 0 <= start <= end).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoset.session import fresh_dir, parts
from chronoset.sources.sinks import write_table


def well_formed(instances: DataFrame) -> DataFrame:
    t0, t1 = F.col("t_start"), F.col("t_end")
    return instances.filter(
        t0.isNotNull() & t1.isNotNull() & ~F.isnan(t0) & ~F.isnan(t1) & (t0 >= 0) & (t0 <= t1))


def follows_presence(instances: DataFrame) -> DataFrame:
    """Per sequence: ordered label pairs (a, b) where some instance of a ends no later than a
    distinct instance of b starts.

    For a != b this is ``min end of a <= max start of b``. For a = b, let y be the instance
    with the greatest (start, end, inst_id); then a follows itself exactly when some other
    instance ends by y's start. Among the instances with the least end, the ones with the
    least and the greatest inst_id cover that test, so everything is a per-(sequence, label)
    aggregate that combines map-side; only the label-level summaries of one sequence are
    paired, never its instances.
    """
    per = instances.groupBy("seq_id", "event").agg(
        F.min("t_end").alias("min_end"),
        F.max(F.struct("t_start", "t_end", "inst_id")).alias("_last"),
        F.min(F.struct("t_end", "inst_id")).alias("_lo"),
        F.min(F.struct("t_end", (-F.col("inst_id")).alias("neg_id"))).alias("_hi"),
    )
    last = F.col("_last")
    self_follows = (
        ((F.col("_lo.inst_id") != last["inst_id"]) & (F.col("_lo.t_end") <= last["t_start"]))
        | ((-F.col("_hi.neg_id") != last["inst_id"]) & (F.col("_hi.t_end") <= last["t_start"]))
    )
    per = per.select("seq_id", "event", "min_end", last["t_start"].alias("max_start"), self_follows.alias("self_ok"))
    lists = per.groupBy("seq_id").agg(F.collect_list(F.struct("event", "min_end", "max_start", "self_ok")).alias("_l"))
    pairs = lists.select("seq_id", F.explode("_l").alias("a"), "_l").select(
        "seq_id", "a", F.explode("_l").alias("b"))
    ok = F.when(F.col("a.event") == F.col("b.event"), F.col("a.self_ok")).otherwise(
        F.col("a.min_end") <= F.col("b.max_start"))
    return pairs.filter(ok).select("seq_id", F.col("a.event").alias("event_a"), F.col("b.event").alias("event_b"))


RELATIONS = ["equals", "starts", "before", "meets", "overlaps", "finished_by", "contains"]

def _pairs_per_sequence(per_label: DataFrame, cond, relation: str) -> DataFrame:
    """Label pairs a != b of one sequence whose summaries satisfy ``cond(a, b)``."""
    lists = per_label.groupBy("seq_id").agg(F.collect_list(F.struct(*[c for c in per_label.columns if c != "seq_id"])).alias("_l"))
    pairs = lists.select("seq_id", F.explode("_l").alias("a"), "_l").select("seq_id", "a", F.explode("_l").alias("b"))
    return pairs.filter((F.col("a.event") != F.col("b.event")) & cond(F.col("a"), F.col("b"))).select(
        "seq_id", F.col("a.event").alias("event_a"), F.lit(relation).alias("relation"), F.col("b.event").alias("event_b"))


def _self_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    a = left.withColumnRenamed("event", "event_a")
    b = right.withColumnRenamed("event", "event_b")
    return a.join(b, keys).filter(F.col("event_a") != F.col("event_b"))


#: A sequence with more distinct intervals is dense: its pairs are not compared one by one.
DENSE = 200


def relation_presence(instances: DataFrame) -> DataFrame:
    """Per sequence: the distinct (event_a, relation, event_b) shown by some instance pair,
    a != b, x of a first (earlier start, or same start and no later end); the relation is
    the first of ``RELATIONS`` that holds.

    Sequences of up to ``DENSE`` intervals are dealt out once, and each is compared where it lies. The few dense
    ones are spread over many tasks.
    """
    # Storing the distinct intervals cuts the lineage, so the log is resolved once, not once per branch.
    iv = write_table(instances.select("seq_id", "event", "t_start", "t_end").distinct(), fresh_dir(instances.sparkSession, "relation_intervals"))
    dense = iv.groupBy("seq_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > DENSE).select("seq_id")
    dense = write_table(dense, fresh_dir(iv.sparkSession, "dense_sequences"))
    return _compared(iv.join(dense, "seq_id", "left_anti"), parts(iv, 100_000)).unionByName(_dense_presence(iv.join(dense, "seq_id", "left_semi")))


def _compared(iv: DataFrame, n_parts: int) -> DataFrame:
    """The relations of short sequences, from all pairs of their intervals."""
    dealt = iv.repartition(n_parts, "seq_id")
    side = lambda name: dealt.select("seq_id", F.struct("event", "t_start", "t_end").alias(name))
    x, y = F.col("x"), F.col("y")
    first = (x["t_start"] < y["t_start"]) | ((x["t_start"] == y["t_start"]) & (x["t_end"] <= y["t_end"]))
    return side("x").join(side("y"), "seq_id").where((x["event"] != y["event"]) & first).select(
        "seq_id", x["event"].alias("event_a"), _relation(x, y).alias("relation"), y["event"].alias("event_b")).distinct()


def _dense_presence(iv: DataFrame) -> DataFrame:
    """The relations of dense sequences, each found without comparing all pairs of intervals:

    * before      -- per-label aggregates: min end of a < max start of b;
    * equals      -- equi-join on (sequence, start, end);
    * starts      -- equi-join on (sequence, start): min end of a there < max end of b;
    * meets       -- equi-join of a's ends (of non-empty intervals) with b's starts;
    * finished_by -- equi-join on (sequence, end): min start of a there < max start of b;
    * overlaps, contains -- the pairs where y starts strictly inside x; y's end decides which. Time is cut
      into buckets, more for a dense sequence. In the buckets where x begins and ends it
      meets each y that starts there. Of all the intervals of a label that span a whole bucket only the least and the
      greatest end matter. So a dense sequence spreads over many tasks, and its work grows far slower than its
      pairs of instances.
    """
    per_label = iv.groupBy("seq_id", "event").agg(F.min("t_end").alias("min_end"), F.max("t_start").alias("max_start"))
    before = _pairs_per_sequence(per_label, lambda a, b: a["min_end"] < b["max_start"], "before")

    equals = _self_join(iv.select("seq_id", "t_start", "t_end", "event"), iv.select("seq_id", "t_start", "t_end", "event"),
                        ["seq_id", "t_start", "t_end"]).select("seq_id", "event_a", F.lit("equals").alias("relation"), "event_b")

    at_start = iv.groupBy("seq_id", "t_start", "event").agg(F.min("t_end").alias("mn"), F.max("t_end").alias("mx"))
    starts = _self_join(at_start.select("seq_id", "t_start", "event", F.col("mn").alias("_mn_a")),
                        at_start.select("seq_id", "t_start", "event", F.col("mx").alias("_mx_b")), ["seq_id", "t_start"])
    starts = starts.filter(F.col("_mn_a") < F.col("_mx_b")).select("seq_id", "event_a", F.lit("starts").alias("relation"), "event_b")

    ends = iv.filter(F.col("t_start") < F.col("t_end")).select("seq_id", F.col("t_end").alias("t"), "event").distinct()
    begins = iv.select("seq_id", F.col("t_start").alias("t"), "event").distinct()
    meets = _self_join(ends, begins, ["seq_id", "t"]).select("seq_id", "event_a", F.lit("meets").alias("relation"), "event_b")

    at_end = iv.filter(F.col("t_start") < F.col("t_end")).groupBy("seq_id", "t_end", "event").agg(F.min("t_start").alias("mn"), F.max("t_start").alias("mx"))
    finished = _self_join(at_end.select("seq_id", "t_end", "event", F.col("mn").alias("_mn_a")),
                          at_end.select("seq_id", "t_end", "event", F.col("mx").alias("_mx_b")), ["seq_id", "t_end"])
    finished = finished.filter(F.col("_mn_a") < F.col("_mx_b")).select("seq_id", "event_a", F.lit("finished_by").alias("relation"), "event_b")

    found = before.unionByName(equals).unionByName(starts).unionByName(meets).unionByName(finished)
    return found.unionByName(_started_inside(iv)).distinct()


def _started_inside(iv: DataFrame) -> DataFrame:
    """The distinct (a, overlaps or contains, b) of each sequence."""
    span = iv.groupBy("seq_id").agg(F.max("t_start").alias("_last"), F.count(F.lit(1)).alias("_n"))
    # A short sequence has one bucket; a long one as many as the square root of its instances.
    span = span.withColumn("_n", F.ceil(F.sqrt("_n") * F.least(F.lit(1.0), F.col("_n") / 1000)))
    width = F.greatest(F.col("_last") / F.col("_n"), F.lit(1e-9))
    sized = iv.join(span, "seq_id").withColumn("_w", width)
    bucket = lambda t: F.least(F.floor(F.col(t) / F.col("_w")), F.col("_n")).cast("int")
    sized = sized.select("seq_id", "event", "t_start", "t_end", bucket("t_start").alias("_first"), bucket("t_end").alias("_final"))
    ys = sized.select("seq_id", F.col("event").alias("event_b"), F.col("t_start").alias("ys"), F.col("t_end").alias("ye"), F.col("_first").alias("_b"))
    xs = sized.where("t_start < t_end").withColumnRenamed("event", "event_a")

    edges = xs.select("seq_id", "event_a", "t_start", "t_end", F.explode(F.array_distinct(F.array("_first", "_final"))).alias("_b"))
    near = edges.join(ys, ["seq_id", "_b"]).where("event_a <> event_b and t_start < ys and ys < t_end and t_end <> ye").select(
        "seq_id", "event_a", F.when(F.col("t_end") < F.col("ye"), "overlaps").otherwise("contains").alias("relation"), "event_b")

    whole = xs.where("_final - _first > 1").select("seq_id", "event_a", "t_end", F.explode(F.sequence(F.col("_first") + 1, F.col("_final") - 1)).alias("_b"))
    whole = whole.groupBy("seq_id", "_b", "event_a").agg(F.min("t_end").alias("mn"), F.max("t_end").alias("mx"))
    kinds = F.array_compact(F.array(F.when(F.col("mn") < F.col("ye"), "overlaps"), F.when(F.col("mx") > F.col("ye"), "contains")))
    far = whole.join(ys, ["seq_id", "_b"]).where("event_a <> event_b").select("seq_id", "event_a", F.explode(kinds).alias("relation"), "event_b")
    return near.unionByName(far).distinct()


def _relation(x: Column, y: Column) -> Column:
    """How interval x stands to y, which doesn't come before it in the order of (start, end)."""
    return (F.when((x["t_start"] == y["t_start"]) & (x["t_end"] == y["t_end"]), "equals").when(x["t_start"] == y["t_start"], "starts")
            .when(x["t_end"] < y["t_start"], "before").when(x["t_end"] == y["t_start"], "meets")
            .when(x["t_end"] < y["t_end"], "overlaps").when(x["t_end"] == y["t_end"], "finished_by").otherwise("contains"))


def relation_hierarchy(instances: DataFrame, n, min_support: float, max_level: int | None = None) -> DataFrame:
    """Frequent sets of labels with the time relation of every two members, level by level.

    A pattern (e1..ek; r12, r13, r23, r14, ...) holds in a sequence that has instances x1..xk of these distinct labels, in
    order of (start, end, label), with relation r of ``RELATIONS`` between each two. Every part of a frequent pattern is
    frequent, so a level grows from the occurrences of the last one's frequent patterns: two that differ only in their last
    instance make one of the next level, if those two instances form a frequent pair. Returns ``level``, ``events``,
    ``relations``, ``seq_count`` and ``support``; level 1 has no relations.

    Occurrences of frequent patterns are kept, as a pattern can't be told from those of its pairs; the others are only
    counted. Their number grows with the product of the members' instances in a sequence; a higher ``min_support`` or a
    ``max_level`` limits it.
    """
    spark = instances.sparkSession
    keep = lambda df, name: write_table(df, fresh_dir(spark, name))
    number = F.monotonically_increasing_id()

    def frequent(occurrences: DataFrame, pattern: list[str]) -> DataFrame:
        counts = occurrences.select("seq_id", *pattern).distinct().groupBy(*pattern).agg(F.count(F.lit(1)).alias("seq_count"))
        return counts.withColumn("support", F.col("seq_count") / n).where(F.col("support") >= F.lit(float(min_support)))

    iv = keep(instances.select("seq_id", "event", "t_start", "t_end").distinct(), "relation-intervals")
    # Numbers stand for labels and patterns from here on. Those of labels keep their order.
    labels = keep(frequent(iv, ["event"]).orderBy("event").select(
        number.alias("pattern"), F.array("event").alias("events"), F.array().cast("array<string>").alias("relations"), "seq_count", "support"), "relation-patterns")
    found = iv.join(labels.select(F.col("events")[0].alias("event"), "pattern"), "event").select(
        "seq_id", F.lit(0).cast("long").alias("stem"), "pattern", F.struct("t_start", "t_end", F.col("pattern").alias("label")).alias("last"))
    level, levels, pairs = 1, [labels], None
    while not levels[-1].isEmpty() and level != max_level:
        # An occurrence is its last instance and the number of its stem, the occurrence without that instance.
        found = keep(found.withColumn("id", number), "occurrences")
        dealt = found.repartition(parts(found, 100_000), "seq_id", "stem")
        x, y = F.col("x"), F.col("y")
        grown = dealt.select("seq_id", "stem", "id", F.col("pattern").alias("first"), F.col("last").alias("x")).join(
            dealt.select("seq_id", "stem", F.col("pattern").alias("second"), F.col("last").alias("y")), ["seq_id", "stem"])
        grown = grown.where((x["label"] != y["label"]) & (x < y)).withColumn("relation", _relation(x, y))
        if pairs is not None:
            grown = grown.join(pairs, (x["label"] == pairs["a"]) & (y["label"] == pairs["b"]) & (grown["relation"] == pairs["r"]), "left_semi")
        kinds = keep(frequent(grown, ["first", "second", "relation"]).withColumn("pattern", number), "relation-kinds")
        pairs = kinds.select(F.col("first").alias("a"), F.col("second").alias("b"), F.col("relation").alias("r")) if pairs is None else pairs
        named = lambda key: levels[-1].select(F.col("pattern").alias(key), F.struct("events", "relations").alias(f"_{key}"))
        # The second pattern's last relations are those of the new instance to the stem.
        stem = F.slice("_second.relations", (level - 1) * (level - 2) // 2 + 1, level - 1)
        levels.append(keep(kinds.join(named("first"), "first").join(named("second"), "second").select(
            "pattern", F.concat("_first.events", F.slice("_second.events", -1, 1)).alias("events"),
            F.concat("_first.relations", stem, F.array("relation")).alias("relations"), "seq_count", "support"), "relation-patterns"))
        found = grown.join(kinds.select("first", "second", "relation", "pattern"), ["first", "second", "relation"]).select(
            "seq_id", F.col("id").alias("stem"), "pattern", y.alias("last"))
        level += 1
    out = [df.select(F.lit(k).alias("level"), "events", "relations", "seq_count", "support") for k, df in enumerate(levels, 1)]
    return reduce(DataFrame.unionByName, out)


def chain_hierarchy(instances: DataFrame, n, min_support: float, max_level: int | None = None) -> DataFrame:
    """Frequent temporal chains of distinct labels, level by level.

    A chain a1 -> a2 -> ... -> ak holds in a sequence when it has instances x1..xk of those
    labels with each ending no later than the next starts. Level 1 is the labels, level 2
    the follows pairs of distinct labels, and so on while any chain is frequent. A chain's
    support can only fall as it grows, so each level extends only frequent chains.

    Each sequence keeps, per frequent chain, the earliest end at which the chain can be
    completed (a greedy choice that is optimal for extension); extending by label b takes
    the least end among b's instances starting at or after it. Frontiers are written out
    at every level to bound lineage, and joined in more parts when there are more of them.
    """
    spark = instances.sparkSession
    s = F.lit(float(min_support))
    iv = write_table(instances.select("seq_id", "event", "t_start", "t_end").distinct(),
                     fresh_dir(spark, "chain_intervals"))
    frontier = write_table(iv.groupBy("seq_id", "event").agg(F.min("t_end").alias("end")).select(
        "seq_id", F.array("event").alias("chain"), "end"), fresh_dir(spark, "chains_frontier1"))
    levels = []
    k = 1
    while True:
        counts = frontier.groupBy("chain").agg(F.count(F.lit(1)).alias("seq_count"))
        counts = counts.withColumn("support", F.col("seq_count") / n).filter(F.col("support") >= s)
        counts = write_table(counts.withColumn("level", F.lit(k)), fresh_dir(spark, f"chains_level{k}"))
        if counts.isEmpty():
            break
        levels.append(counts)
        if max_level is not None and k >= max_level:
            break
        ends = frontier.join(counts.select("chain"), "chain", "left_semi")
        if k == 1:
            labels = counts.select(F.col("chain")[0].alias("event"))
            nxt = iv.join(labels, "event", "left_semi")
        n_parts = max(parts(frontier), parts(iv))
        nexts = nxt.select("seq_id", F.col("event").alias("_b"), "t_start", "t_end").repartition(n_parts, "seq_id")
        step = ends.repartition(n_parts, "seq_id").join(nexts, "seq_id").filter(
            (F.col("t_start") >= F.col("end")) & ~F.array_contains("chain", F.col("_b")))
        frontier = step.groupBy("seq_id", F.concat("chain", F.array("_b")).alias("chain")).agg(F.min("t_end").alias("end"))
        frontier = write_table(frontier, fresh_dir(spark, f"chains_frontier{k + 1}"))
        k += 1
    if not levels:
        return spark.createDataFrame([], "level int, chain array<string>, seq_count bigint, support double")
    out = levels[0]
    for extra in levels[1:]:
        out = out.unionByName(extra)
    return out.select(F.col("level").cast("int"), "chain", F.col("seq_count").cast("bigint"), "support")
