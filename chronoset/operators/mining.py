"""Support, confidence and the two-level pattern hierarchy.

Definitions (``N`` sequences, ``S(e)`` the sequences holding event ``e``):

* support(e)        = |S(e)| / N
* level 1           = events with support >= min_support, confidence 1
* support(a, b)     = |S(a) & S(b)| / N for level-1 events a <= b (code point), a = b included
* confidence(a, b)  = |S(a) & S(b)| / max(|S(a)|, |S(b)|)   (symmetric, "all-confidence")
* level 2           = pairs reaching both thresholds, inclusive

Time plays no part: a pattern is co-occurrence in a sequence. Every function takes a
``baskets`` frame (group columns, ``seq_id``, ``labels``: the sorted distinct labels of one
sequence) so that the instance table is shuffled once, on the sequence id, and each later
step works on the small per-label or per-pair aggregates. ``n`` is either a Column (a literal
or a scalar subquery) or a DataFrame of group columns plus ``n``, for per-group totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoset.operators.ranking import dense_positions
from chronoset.schemas import check_threshold

PATTERN_COLUMNS = ["level", "event_a", "event_b", "seq_count", "support", "confidence"]


def baskets(instances: DataFrame, groups: list[str] | None = None, seq: str = "seq_id",
            event: str = "event") -> DataFrame:
    """One row per sequence: its distinct non-null labels, sorted by code point.

    ``collect_set`` combines map-side, so a sequence that holds a large share of all rows
    still reaches its reducer as at most one set per map task, and the set is bounded by the
    label vocabulary, not by the number of rows.
    """
    groups = groups or []
    return instances.groupBy(*groups, seq).agg(
        F.sort_array(F.collect_set(F.col(event))).alias("labels")
    ).withColumnRenamed(seq, "seq_id")


def _with_support(df: DataFrame, n, groups: list[str]) -> DataFrame:
    if isinstance(n, DataFrame):
        if not groups:
            raise ValueError("per-group totals need group columns")
        df = df.join(n, groups)
        return df.withColumn("support", F.col("seq_count") / F.col("n")).drop("n")
    return df.withColumn("support", F.col("seq_count") / n)


def event_counts(b: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Per label (and group): ``seq_count``, the sequences holding it."""
    groups = groups or []
    return (
        b.select(*groups, F.explode("labels").alias("event"))
        .groupBy(*groups, "event")
        .agg(F.count(F.lit(1)).alias("seq_count"))
    )


def event_support(b: DataFrame, n, groups: list[str] | None = None) -> DataFrame:
    """Per label: ``seq_count`` and ``support`` = seq_count / N, without a threshold."""
    groups = groups or []
    return _with_support(event_counts(b, groups), n, groups)


def frequent_events(b: DataFrame, n, min_support: float, groups: list[str] | None = None) -> DataFrame:
    """Level 1: labels whose support reaches ``min_support`` (inclusive); confidence 1.

    The test is ``seq_count / N >= min_support`` in doubles, as a count test against
    ``ceil(min_support * N)`` would reject 7 of 100 at 0.07.
    """
    groups = groups or []
    return (
        event_support(b, n, groups)
        .filter(F.col("support") >= F.lit(float(min_support)))
        .withColumn("confidence", F.lit(1.0))
    )


def pair_triangle(labels: Column, self_pairs: bool) -> Column:
    """Pairs (a, b) with a before or at b in a sorted label array, as an array of structs."""
    offset = 0 if self_pairs else 1
    return F.flatten(
        F.transform(
            labels,
            lambda a, i: F.transform(
                F.slice(labels, i + 1 + offset, F.greatest(F.size(labels) - i - offset, F.lit(0))),
                lambda b: F.struct(a.alias("event_a"), b.alias("event_b")),
            ),
        )
    )


def pair_counts(b: DataFrame, groups: list[str] | None = None, self_pairs: bool = True,
                labels: DataFrame | None = None) -> DataFrame:
    """Per co-occurring pair a <= b (and group): ``seq_count``, sequences holding both.

    Each sequence emits the upper triangle of its sorted label set; the count aggregates
    map-side, so what is shuffled is at most one row per pair and map task. When ``labels``
    is given (one column ``event``), baskets are first cut down to those labels: the Apriori
    prune to level 1, which makes the triangles small at high thresholds.
    """
    groups = groups or []
    if labels is not None:
        b = restrict_baskets(b, labels, groups)
    return (
        b.select(*groups, F.inline(pair_triangle(F.col("labels"), self_pairs)))
        .groupBy(*groups, "event_a", "event_b")
        .agg(F.count(F.lit(1)).alias("seq_count"))
    )


def pair_support(b: DataFrame, n, level1: DataFrame, strategy: str = "basket") -> DataFrame:
    """Support of co-occurring pairs of ``level1`` labels, counted by ``strategy``:
    ``basket`` (expand each sequence's label set) or ``bitmap`` (AND packed presence words)."""
    if strategy == "basket":
        counts = pair_counts(b, labels=level1)
    elif strategy == "bitmap":
        from chronoset.operators.bitmaps import pair_counts_by_bitmap

        presence = b.select("seq_id", F.explode("labels").alias("event"))
        counts = pair_counts_by_bitmap(presence, level1)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return _with_support(counts, n, [])


def restrict_baskets(b: DataFrame, labels: DataFrame, groups: list[str]) -> DataFrame:
    """Keep only listed labels in each basket (labels: groups + ``event``)."""
    kept = (
        b.select(*groups, "seq_id", F.explode("labels").alias("event"))
        .join(labels.select(*groups, "event"), [*groups, "event"], "left_semi")
    )
    return kept.groupBy(*groups, "seq_id").agg(F.sort_array(F.collect_list("event")).alias("labels"))


def candidate_pairs(level1: DataFrame, self_pairs: bool = True) -> DataFrame:
    """All pairs a <= b of level-1 labels, a = b included unless ``self_pairs`` is False.

    F labels give F(F+1)/2 rows. Labels are numbered densely in code-point order; label i
    expands to the indices i..F-1 and an equi-join on the index names the partner, so the
    pairs are produced by a distributed explode and hash join, not a nested-loop product.
    """
    ranked = dense_positions(level1.select("event"), "event", out="_i")
    total = ranked.select(F.count(F.lit(1))).scalar()
    left = ranked.select(
        F.col("event").alias("event_a"),
        F.explode(F.sequence(F.col("_i"), F.greatest(total - 1, F.col("_i")))).alias("_j"),
    ).filter(F.col("_j") < total)
    if not self_pairs:
        left = left.join(ranked.select(F.col("_i").alias("_ia"), F.col("event").alias("event_a")),
                         "event_a").filter(F.col("_j") > F.col("_ia")).drop("_ia")
    right = ranked.select(F.col("_i").alias("_j"), F.col("event").alias("event_b"))
    return left.join(right, "_j").select("event_a", "event_b")


def score_pairs(pairs: DataFrame, level1: DataFrame, n, groups: list[str] | None = None) -> DataFrame:
    """Attach support and confidence to pair counts; inner joins keep level-1 pairs only."""
    groups = groups or []
    ca = level1.select(*groups, F.col("event").alias("event_a"), F.col("seq_count").alias("_ca"))
    cb = level1.select(*groups, F.col("event").alias("event_b"), F.col("seq_count").alias("_cb"))
    scored = pairs.join(ca, [*groups, "event_a"]).join(cb, [*groups, "event_b"])
    scored = _with_support(scored, n, groups)
    return scored.withColumn(
        "confidence", F.col("seq_count") / F.greatest(F.col("_ca"), F.col("_cb"))
    ).drop("_ca", "_cb")


def frequent_pairs(b: DataFrame, n, min_support: float, min_confidence: float | None = None,
                   groups: list[str] | None = None, self_pairs: bool = True,
                   level1: DataFrame | None = None, prune: bool = False) -> DataFrame:
    """Level 2: level-1 pairs whose support and confidence reach the thresholds (inclusive).

    A pair's support never exceeds either label's support, so a pair above ``min_support``
    is made of level-1 labels; counting observed pairs and joining level 1 afterwards gives
    the same rows without a join on the big side. At ``min_support`` 0, pairs that never
    meet also pass, with support and confidence 0; they come from ``candidate_pairs``.
    ``prune`` cuts baskets to level-1 labels before pairing (worth it at high thresholds).
    """
    groups = groups or []
    check_threshold("min_support", min_support)
    check_threshold("min_confidence", min_confidence, allow_none=True)
    if level1 is None:
        level1 = frequent_events(b, n, min_support, groups)
    observed = pair_counts(b, groups, self_pairs, labels=level1 if prune else None)
    if min_support <= 0.0:
        if groups:
            raise ValueError("zero support with groups is not supported")
        cands = candidate_pairs(level1, self_pairs)
        observed = cands.join(observed, ["event_a", "event_b"], "left").fillna(0, ["seq_count"])
    scored = score_pairs(observed, level1, n, groups)
    keep = F.col("support") >= F.lit(float(min_support))
    if min_confidence is not None:
        keep = keep & (F.col("confidence") >= F.lit(float(min_confidence)))
    return scored.filter(keep)


def mine_patterns(b: DataFrame, n, min_support: float = 0.6, min_confidence: float | None = None,
                  groups: list[str] | None = None, self_pairs: bool = True,
                  prune: bool = False) -> DataFrame:
    """Both levels as one table: level 1 rows carry a null ``event_b`` and confidence 1."""
    groups = groups or []
    check_threshold("min_support", min_support)
    check_threshold("min_confidence", min_confidence, allow_none=True)
    level1 = frequent_events(b, n, min_support, groups)
    level2 = frequent_pairs(b, n, min_support, min_confidence, groups, self_pairs, level1, prune)
    one = level1.select(
        *groups, F.lit(1).alias("level"), F.col("event").alias("event_a"),
        F.lit(None).cast("string").alias("event_b"), "seq_count", "support", "confidence",
    )
    two = level2.select(*groups, F.lit(2).alias("level"), "event_a", "event_b", "seq_count",
                        "support", "confidence")
    return one.unionByName(two).select(*groups, *_pattern_types())


def _pattern_types() -> list[Column]:
    return [
        F.col("level").cast("int").alias("level"),
        F.col("event_a").cast("string").alias("event_a"),
        F.col("event_b").cast("string").alias("event_b"),
        F.col("seq_count").cast("bigint").alias("seq_count"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
    ]


def preview_patterns(level2: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` pairs by support descending, then labels ascending; ``pos`` from 1.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its own best ``n``.
    """
    top = level2.orderBy(F.col("support").desc(), "event_a", "event_b").limit(n)
    w = Window.orderBy(F.col("support").desc(), "event_a", "event_b")
    return top.withColumn("pos", F.row_number().over(w).cast("int"))


def _passed_steps(support: Column, steps: int) -> Column:
    """Largest k in [0, steps] with support >= k / steps (the double nearest k/steps)."""
    k0 = F.least(F.floor(support * steps), F.lit(steps)).cast("int")
    up = F.when((k0 < steps) & (support >= (k0 + 1) / F.lit(float(steps))), 1).otherwise(0)
    down = F.when(support < k0 / F.lit(float(steps)), 1).otherwise(0)
    return k0 + up - down


def threshold_profile(b: DataFrame, n, steps: int = 20) -> DataFrame:
    """How many labels and pairs reach each support threshold k/steps, k = 0..steps.

    One pass of counts serves every threshold: each label (and each observed pair) finds the
    largest threshold it reaches and is counted once for every threshold up to it. A pair
    reaches ``s`` exactly when its own support does, since that never exceeds its labels'.
    At threshold 0 every pair of labels passes, met or not: F(F+1)/2 of them.
    """
    singles = event_support(b, n)
    pairs = pair_counts(b)
    pairs = pairs.withColumn("support", F.col("seq_count") / n)

    def per_step(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select(F.explode(F.sequence(F.lit(0), _passed_steps(F.col("support"), steps))).alias("k"))
            .groupBy("k").agg(F.count(F.lit(1)).alias(name))
        )

    grid = b.sparkSession.range(steps + 1).select(F.col("id").cast("int").alias("k"))
    out = grid.join(per_step(singles, "n_events"), "k", "left").join(per_step(pairs, "n_observed"), "k", "left")
    f = F.coalesce(F.col("n_events"), F.lit(0))
    return out.select(
        (F.col("k") / F.lit(float(steps))).alias("min_support"),
        f.cast("bigint").alias("n_events"),
        F.when(F.col("k") == 0, (f * (f + 1) / 2).cast("bigint"))
        .otherwise(F.coalesce(F.col("n_observed"), F.lit(0))).cast("bigint").alias("n_pairs"),
    )


def patterns_from_counts(singles: DataFrame, pairs: DataFrame, min_support: float,
                         min_confidence: float | None = None, self_pairs: bool = True) -> DataFrame:
    """The two-level table from precomputed counts, for many thresholds over one pass.

    ``singles`` is (event, seq_count, support) for every label, ``pairs`` the scored
    observed pairs (event_a, event_b, seq_count, support, confidence).
    """
    s = F.lit(float(min_support))
    level1 = singles.filter(F.col("support") >= s).withColumn("confidence", F.lit(1.0))
    level2 = pairs.filter(F.col("support") >= s)
    if min_support <= 0.0:
        cands = candidate_pairs(level1, self_pairs)
        missing = cands.join(pairs.select("event_a", "event_b"), ["event_a", "event_b"], "left_anti")
        level2 = level2.unionByName(missing.select(
            "event_a", "event_b", F.lit(0).cast("bigint").alias("seq_count"),
            F.lit(0.0).alias("support"), F.lit(0.0).alias("confidence")))
    if not self_pairs:
        level2 = level2.filter(F.col("event_a") != F.col("event_b"))
    if min_confidence is not None:
        level2 = level2.filter(F.col("confidence") >= F.lit(float(min_confidence)))
    one = level1.select(F.lit(1).alias("level"), F.col("event").alias("event_a"),
                        F.lit(None).cast("string").alias("event_b"), "seq_count", "support", "confidence")
    two = level2.select(F.lit(2).alias("level"), "event_a", "event_b", "seq_count", "support", "confidence")
    return one.unionByName(two).select(*_pattern_types())


def patterns_for_runs(singles: DataFrame, pairs: DataFrame, runs: list[tuple]) -> DataFrame:
    """Pattern tables of many mining requests over the same counts, in one pass.

    ``runs`` holds (run_id, min_support, min_confidence or None, self_pairs). Each label and
    pair row is tagged with the requests it satisfies and exploded once per request, so the
    count tables are scanned once instead of once per request. Requests with support 0 also
    take the pairs that never meet, from one shared candidate table.
    """
    req = F.array(*[
        F.struct(F.lit(int(r)).cast("bigint").alias("run_id"), F.lit(float(s)).alias("s"),
                 F.lit(None if c is None else float(c)).cast("double").alias("c"), F.lit(bool(p)).alias("p"))
        for r, s, c, p in runs
    ])
    one = singles.select(
        F.explode(F.filter(req, lambda q: F.col("support") >= q["s"])).alias("q"),
        F.lit(1).alias("level"), F.col("event").alias("event_a"), F.lit(None).cast("string").alias("event_b"),
        "seq_count", "support", F.lit(1.0).alias("confidence"))
    level2 = pairs.select("event_a", "event_b", "seq_count", "support", "confidence")
    if any(s <= 0.0 for _, s, _, _ in runs):
        cands = candidate_pairs(singles)
        missing = cands.join(pairs.select("event_a", "event_b"), ["event_a", "event_b"], "left_anti")
        level2 = level2.unionByName(missing.select(
            "event_a", "event_b", F.lit(0).cast("bigint").alias("seq_count"),
            F.lit(0.0).alias("support"), F.lit(0.0).alias("confidence")))

    def passes(q):
        return ((F.col("support") >= q["s"]) & (q["c"].isNull() | (F.col("confidence") >= q["c"]))
                & (q["p"] | (F.col("event_a") != F.col("event_b"))))

    two = level2.select(F.explode(F.filter(req, passes)).alias("q"), F.lit(2).alias("level"), "event_a", "event_b",
                        "seq_count", "support", "confidence")
    return one.unionByName(two).select(F.col("q.run_id").alias("run_id"), *_pattern_types())


def pair_lift(b: DataFrame, n, min_support: float = 0.01) -> DataFrame:
    """Association measures of co-occurring distinct labels a < b with pair support >= s:
    lift = supp(a,b) / (supp(a) * supp(b)), and the two rule confidences
    P(b | a) = count(a,b) / count(a) and P(a | b) = count(a,b) / count(b)."""
    check_threshold("min_support", min_support)
    singles = event_support(b, n)
    pairs = pair_counts(b, self_pairs=False).withColumn("support", F.col("seq_count") / n).filter(
        F.col("support") >= F.lit(float(min_support)))
    sa = singles.select(F.col("event").alias("event_a"), F.col("seq_count").alias("_ca"), F.col("support").alias("_sa"))
    sb = singles.select(F.col("event").alias("event_b"), F.col("seq_count").alias("_cb"), F.col("support").alias("_sb"))
    j = pairs.join(sa, "event_a").join(sb, "event_b")
    return j.select(
        "event_a", "event_b", "seq_count", "support",
        (F.col("support") / (F.col("_sa") * F.col("_sb"))).alias("lift"),
        (F.col("seq_count") / F.col("_ca")).alias("confidence_a_to_b"),
        (F.col("seq_count") / F.col("_cb")).alias("confidence_b_to_a"),
    )
