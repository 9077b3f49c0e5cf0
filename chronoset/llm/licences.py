"""Find licence notices: a trained paragraph classifier, confirmed by comparison with known notices.

The classifier is a sparse logistic regression over hashed words and word pairs, with one class for each
licence family and one for everything else. It is trained in each run on the notices below, in several
wordings, and on a bounded sample of the corpus' own paragraphs as the other class. How sure it must be of a
notice that resembles no known one follows from its probabilities over the whole corpus. Everything runs on
built-in SQL functions and Spark's own models.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.llm.columns import let
from chronoset.session import fresh_dir, scalar
from chronoset.sources.sinks import write_table
from chronoset.sources.tables import table_path

#: Usual short notices of each family, as they stand in files and on pages.
NOTICES = {
    "mit": ("released under the mit license", "licensed under the mit license", "mit license", "this project is licensed under the terms of the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    "apache": ("licensed under the apache license version 2 0", "apache license version 2 0", "released under the apache 2 0 license",
               "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    "gpl": ("this work is licensed under the gnu general public license version 3", "gnu general public license version 2", "released under the gnu gpl v3",
            "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
            "licensed under the gnu lesser general public license", "gnu affero general public license version 3"),
    "bsd": ("released under the bsd license", "licensed under the bsd 3 clause license", "bsd 2 clause license",
            "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    "mozilla": ("this source code form is subject to the terms of the mozilla public license v 2 0", "licensed under the mozilla public license version 2 0"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
            "licensed under the isc license", "released under the isc license"),
    "eclipse": ("made available under the terms of the eclipse public license 2 0", "licensed under the eclipse public license v 1 0",
                "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    "zlib": ("this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages",
             "licensed under the zlib license"),
    "boost": ("distributed under the boost software license version 1 0", "boost software license version 1 0"),
    "european_union": ("licensed under the eupl version 1 2", "european union public licence v 1 2"),
    "artistic": ("released under the artistic license 2 0", "you may distribute this under the terms of the artistic license"),
    "creative_commons": ("licensed under cc by nc 4 0", "licensed under cc by sa 4 0", "licensed under cc by 4 0", "cc by nc nd 4 0",
                         "this work is licensed under a creative commons attribution 4 0 international license",
                         "creative commons attribution sharealike 3 0 unported license", "licensed under cc by nc sa 3 0"),
    "public_domain": ("this is free and unencumbered software released into the public domain", "dedicated to the public domain under cc0 1 0",
                      "this work is in the public domain", "cc0 1 0 universal public domain dedication"),
    "reserved": ("all rights reserved", "copyright 2020 the authors all rights reserved", "no part of this publication may be reproduced without prior written permission",
                 "copyright all rights reserved unauthorized copying is prohibited"),
}
#: Sentences that share words with notices but grant nothing.
OTHER = ("the driver must show a license to the officer", "a license plate was found near the public road", "she filed the patent under general terms",
         "the apache helicopter landed at version two of the base", "students of mit released a new study", "the public library is open to the general public",
         "his rights were reserved for another day", "the creative team met in the commons", "you may use this road except in winter",
         "work is under way in the city", "version 3 of the report is out", "the authors thank all readers", "all of the seats are reserved",
         "released under pressure", "this work is hard", "subject to the terms of the agreement")
FAMILIES = (None, *NOTICES)
#: Documents that lend a piece each to train the other class, about.
SAMPLE = 2000
FEATURES = 1 << 14
#: The least probability at which the classifier is believed.
SURE = 0.9
#: Share of the pieces unlike any known notice that may count as unknown notices.
UNKNOWN = 0.001
#: Words of a paragraph read at a time. A notice inside a long paragraph then stands out from its
#: surroundings; pieces overlap by half.
WINDOW = 24
#: Words whose pieces are looked at together, a multiple of half a piece.
STRETCH = 48
#: Share of a known notice's word pairs that a piece must hold to confirm its family.
CONFIRM = 0.6


def _terms(words: Column) -> Column:
    """Words and pairs of neighbouring words."""
    return F.concat(words, F.transform(F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda w, i: F.concat(words[i], F.lit(" "), w)))


def _plain_lines(text: str) -> Column:
    """The words of every line that has any: letters and digits in lower case."""
    plain = F.transform(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " "), "\n"), lambda line: F.btrim(line))
    return F.transform(F.filter(plain, lambda line: line != ""), lambda line: F.split(line, " "))


def _piece_size(at: Column, total: Column) -> Column:
    """How many words the piece has that starts at ``at``, a multiple of half a piece, of ``total`` words; 0 if none does."""
    return F.when((at == 0) | (total - at > WINDOW // 2), F.least(F.lit(WINDOW), total - at)).otherwise(0)


def stretches(docs: DataFrame) -> DataFrame:
    """The paragraphs in ``body``, in stretches with all words of the pieces that start in their first ``STRETCH`` words.

    ``kept`` as it is, ``row``, ``paragraph`` from 0, ``words``, and how long the pieces are that start at each of the first
    words (``in_line``) and at each half piece (``in_block``), 0 for none. Blank lines separate paragraphs. Each line is cut
    into pieces of up to ``WINDOW`` words, so that a short notice on a line of its own stands alone. A paragraph of several
    lines is also cut as a whole, so that a notice may be wrapped anywhere. Pieces overlap by half, and every word is in one.
    """
    blocks = docs.select("kept", F.monotonically_increasing_id().alias("row"), F.posexplode(F.split("body", r"\n(?:[\x20\t\r]*+\n)+")).alias("paragraph", "block"))
    half = WINDOW // 2
    sizes = lambda n: F.flatten(F.transform(F.sequence(F.lit(0), n - 1, F.lit(half)), lambda k: F.concat(
        F.array(_piece_size(k, n)), F.array_repeat(F.lit(0), F.least(F.lit(half), n - k) - 1))))

    def stretch(text: Column, start: Column) -> Column:
        in_block = F.transform(F.array(*map(F.lit, range(0, STRETCH, half))), lambda i: F.when(text["wrapped"], _piece_size(start + i, F.size(text["words"]))).otherwise(0))
        return F.struct(F.slice(text["words"], start + 1, STRETCH + WINDOW - 1).alias("words"), F.slice(text["in_line"], start + 1, STRETCH).alias("in_line"),
                        in_block.alias("in_block"))

    starts = lambda text: F.sequence(F.lit(0), F.greatest(F.size(text["words"]) - 1, F.lit(0)), F.lit(STRETCH))
    text = lambda lines: F.struct(F.flatten(lines).alias("words"), F.flatten(F.transform(lines, lambda line: sizes(F.size(line)))).alias("in_line"),
                                  (F.size(lines) > 1).alias("wrapped"))
    every = let(_plain_lines("block"), lambda lines: let(text(lines), lambda t: F.transform(starts(t), lambda k: stretch(t, k))))
    return blocks.select("kept", "row", "paragraph", F.inline(every))


def cut(stretches: DataFrame) -> DataFrame:
    """The pieces that start in each stretch, with their ``words``."""
    of = lambda sizes, step: F.transform(sizes, lambda n, i: F.slice("words", i * step + 1, n))
    every = F.filter(F.concat(of("in_line", 1), of("in_block", WINDOW // 2)), lambda piece: F.size(piece) > 0)
    return stretches.select("kept", "row", "paragraph", F.explode(every).alias("words"))


def pieces(docs: DataFrame) -> DataFrame:
    """The pieces of every paragraph in ``body``: ``kept`` as it is, ``row``, ``paragraph`` from 0, and ``words``."""
    return cut(stretches(docs))


def train(sample: DataFrame) -> LogisticRegressionModel:
    """The classifier. ``sample`` has ``words``; its pieces that hold a known notice don't count."""
    rows = [(float(FAMILIES.index(f)), x, 20.0) for f, texts in NOTICES.items() for x in texts] + [(0.0, x, 10.0) for x in OTHER]
    known = sample.sparkSession.createDataFrame(rows, "label double, text string, weight double").select("label", F.flatten(_plain_lines("text")).alias("words"), "weight")
    clean = sample.where(closest_notice(F.col("words"))["share"] < CONFIRM).select(F.lit(0.0).alias("label"), "words", F.lit(1.0).alias("weight"))
    clean = write_table(clean, fresh_dir(sample.sparkSession, "licence-sample"))
    return LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=40, family="multinomial").fit(featurize(known.union(clean)))


def featurize(pieces: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(
        pieces.withColumn("terms", let(F.col("words"), _terms))).drop("terms")


def predict(pieces: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the likeliest ``family`` besides the other class, and its ``probability``."""
    scored = model.setProbabilityCol("scores").setRawPredictionCol("").setPredictionCol("").transform(featurize(pieces))
    best = let(F.slice(vector_to_array("scores"), 2, len(NOTICES)), lambda p: let(F.array_max(p), lambda m: F.struct(
        F.element_at(F.array(*map(F.lit, NOTICES)), F.array_position(p, m).cast("int")).alias("family"), m.alias("probability"))))
    return scored.withColumn("best", best).select("*", "best.*").drop("best", "scores", "features")


def within_reach(features: str, model: LogisticRegressionModel) -> Column:
    """Whether a piece with any of these ``features`` could be a notice with a probability of ``SURE``.

    It can't be if all features that speak for a family don't make up for the family's rarity: others only lower its
    probability.
    """
    weights, common = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    needed = math.log(SURE / (1 - SURE)) + common[0] - common[1:]
    if needed.min() <= 0:
        return F.lit(True)
    shares = F.lit((np.maximum(weights[1:] - weights[0], 0) / needed[:, None]).max(axis=0))
    return F.aggregate(F.unwrap_udt(features)["indices"], F.lit(0.0), lambda total, i: total + F.get(shares, i)) > 1 - 1e-6


def likely_stretches(docs: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """For every stretch its number of ``pieces``, and the ``stretch`` itself if one of them could be a notice, else null."""
    count = F.size(F.array_remove(F.concat("in_line", "in_block"), 0))
    whole = F.struct("kept", "row", "paragraph", "words", "in_line", "in_block")
    return featurize(stretches(docs)).select(count.alias("pieces"), F.when(within_reach("features", model), whole).alias("stretch"))


def closest_notice(words: Column) -> Column:
    """The family whose notice a piece holds the largest ``share`` of, by words and word pairs."""
    known = F.array(*[F.struct(F.lit(f).alias("family"), F.split(F.lit(x), " ").alias("words")) for f, texts in NOTICES.items() for x in texts])
    share = lambda have: F.transform(known, lambda n: let(_terms(n["words"]), lambda t: F.struct(
        (F.size(F.array_intersect(t, have)) / F.size(F.array_distinct(t))).alias("share"), F.size(t).alias("size"), n["family"].alias("family"))))
    return let(_terms(words), lambda have: F.array_max(share(have)))


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for each paragraph that holds a licence notice.

    The columns of ``docs`` but the text, then ``paragraph`` (from 0; blank lines separate them), ``family``,
    ``probability`` and ``share`` of the closest known notice. The family is ``unknown`` if the classifier
    is sure of a notice but no known one of that family confirms it; of all pieces that none confirms, the
    likeliest ``UNKNOWN`` share can count, and those that tie with them. Of several notices in a paragraph the one
    closest to a known notice counts. Null and empty texts have no rows; repeated documents each have
    theirs. Columns with the names above are replaced.
    """
    added = ("paragraph", "family", "probability", "share")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (*added, text)]
    docs = docs.select(F.struct(*others, F.lit(0).alias("share")).alias("kept"), F.col(text).alias("body"))

    # One piece of each document that a hash picks, so the sample covers the whole table and stays small.
    n = docs.count()
    sample = pieces(docs.where(F.pmod(F.xxhash64("body"), F.lit(max(n, 1))) < SAMPLE)).where("size(words) > 3")
    sample = sample.groupBy("row").agg(F.min_by("words", F.xxhash64("words")).alias("words")).select("words")
    model = train(sample)
    # Words and pairs are hashed once for each stretch, and again only for the pieces of those that could hold a notice.
    looked = write_table(likely_stretches(docs, model), fresh_dir(docs.sparkSession, "licence-stretches"))
    scored = predict(cut(looked.where("stretch is not null").select("stretch.*")), model)
    closest = let(closest_notice(F.col("words")), lambda c: F.struct(((c["share"] >= CONFIRM) & (c["family"] == F.col("family"))).alias("known"), c["share"].alias("share")))
    likely = F.struct("kept", "row", "paragraph", "family", closest.alias("closest"))
    scored = write_table(scored.select("probability", F.when(F.col("probability") >= SURE, likely).alias("likely")), fresh_dir(docs.sparkSession, "licence-pieces"))
    # The limit for unknown notices is a rank among all pieces that no known one confirms; the unlikely ones only count.
    unknown = scored.where("not likely.closest.known")
    few, known = unknown.count(), scored.where("likely.closest.known").count()
    others = (looked.agg(F.sum("pieces")).first()[0] or 0) - known
    below = few - 1 - others + math.ceil((1 - UNKNOWN) * others)
    limit = scalar(unknown, F.percentile_approx("probability", max(0.0, (below + 0.5) / max(few, 1)), 100_000))
    found = scored.where("likely is not null").select("likely.*", "probability").where(F.col("closest.known") | (F.col("probability") >= limit))
    notice = F.struct("closest.known", "closest.share", "probability", F.when(F.col("closest.known"), F.col("family")).otherwise("unknown").alias("family"))
    best = found.withColumn("notice", notice).groupBy("row", "paragraph").agg(F.max("notice").alias("notice"), F.first("kept").alias("kept"))
    return best.select("kept.*", "paragraph", "notice").drop("share").select("*", "notice.family", "notice.probability", "notice.share").drop("notice")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, by family."""
    return find_licences(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
