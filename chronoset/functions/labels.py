"""Label matching: exact by default, with a loose key for mapping dirty spellings.

The loose key of a label is its Unicode NFC form, stripped of leading and trailing white
space and lower-cased. Spark has no NFC function, so the key is computed by a vectorised
pandas UDF, applied only to distinct labels or to those that no catalogue label equals.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _loose_key_udf():
    # Built inside a function so the UDF ships by value and workers need not import
    # this package.
    def key(labels: pd.Series) -> pd.Series:
        import unicodedata as ud

        return labels.map(lambda s: ud.normalize("NFC", s).strip().lower(), na_action="ignore")

    return F.pandas_udf(key, "string")


def loose_key(col):
    """The loose key of a label column, computed by a vectorised UDF."""
    return _loose_key_udf()(col)


def suggest_labels(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each distinct raw label: ``exact`` (is a catalogue label) and ``suggestion``.

    The suggestion is the one catalogue label with the same loose key, or null when none
    or several match. Both inputs are reduced to distinct labels before the UDF runs.
    """
    cat = catalog.select("event").distinct()
    labels = raw.select("event").filter(F.col("event").isNotNull()).distinct()
    labels = labels.join(cat.select("event", F.lit(True).alias("exact")), "event", "left")
    labels = labels.withColumn("_key", loose_key("event")).join(_catalog_keys(cat), "_key", "left")
    return labels.select("event", F.coalesce("exact", F.lit(False)).alias("exact"), "suggestion")


def _catalog_keys(labels: DataFrame) -> DataFrame:
    """Each loose key of distinct catalogue labels with its label, null where several share it."""
    keys = labels.withColumn("_key", loose_key("event")).groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min("event").alias("_only"))
    return keys.select("_key", F.when(F.col("_n") == 1, F.col("_only")).alias("suggestion"))


def normalize_labels(instances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each instance's label onto the catalogue: exact labels stay, others take their
    unique loose match, and instances with no unique match are dropped.

    Instances only ever meet catalogue-sized tables, so a label that many of them share
    isn't gathered in one task, and loose keys are computed for the inexact ones alone.
    """
    cat = catalog.select("event").distinct()
    exact = instances.join(cat, "event", "left_semi")
    others = instances.join(cat, "event", "left_anti").withColumn("_key", loose_key("event"))
    matches = _catalog_keys(cat).filter(F.col("suggestion").isNotNull())
    mapped = others.join(matches, "_key").withColumn("event", F.col("suggestion")).drop("_key", "suggestion")
    return exact.unionByName(mapped)
