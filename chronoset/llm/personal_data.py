"""Find personal data: sure patterns, and weaker candidates judged by a classifier without hand labels.

Strict patterns give spans that always stand. Looser candidates (and the strict ones) are voted on by
labelers: a pattern check, a gazetteer and the words around. Expectation-maximisation over the counts
of vote patterns estimates how reliable each labeler is; its soft labels train a logistic regression on
votes and shape, which decides on the candidates. All per-row work is built-in SQL functions; only the
counts of vote patterns, whose number is fixed by the labelers, reach the driver.
"""

from __future__ import annotations

from functools import reduce
from math import exp, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.llm.columns import count_kind, join_spans, let, running_sums
from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table
from chronoset.sources.tables import table_path

#: Per kind: what any text with a match must contain, and the pattern. A digit run can only start a
#: match at its first digit, and an address at the start of its run or where the last match ended;
#: saying so keeps long runs linear without changing any match.
BASE = {
    "email": (r"@[A-Za-z0-9-]", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": (r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9]){13,}+"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Candidates that only the classifier can accept.
LOOSE = {
    "local_phone": (r"[0-9]{3}[\x20.-][0-9]{4}", r"(?<![+0-9.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
    "social_number": (r"-[0-9]{2}-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "bank_account": (r"[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
    "spelled_email": (r"(?i)[\x20(\[]at[\x20)\]]", r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{2,64}+\x20?[(\[]at[)\]]\x20?[a-z0-9-]{2,63}+(?:\x20?[(\[]dot[)\]]\x20?|\.)[a-z]{2,10}"),
}
KINDS = (*BASE, *LOOSE)
#: Words that announce personal data, and words that announce other numbers.
CUES = r"(e-?mail|contact|phone|call|tel|fax|mobile|address|ssn|social security|iban|account|card|reach|write to|user)\W*(\w+\W+){0,2}$"
DENIALS = r"(order|invoice|version|isbn|serial|part|model|build|section|figure|sku|ticket|no\.|nr\.|#|\$|€)\W*$"
#: Endings of mail domains and country codes of accounts that are in common use.
GAZETTEER = {
    "email": r"(?i)\.(com|org|net|edu|gov|io|info|de|fr|es|it|nl|uk|eu|us|ca|ch|at|be|se|no|dk|fi|pl|pt|br|mx|jp|cn|in|au)$",
    "spelled_email": r"(?i)(com|org|net|edu|gov|io|info|de|fr|es|it|nl|uk|eu|us|ca|ch|at|be|se|no|dk|fi|pl|pt|br|mx|jp|cn|in|au)$",
    "bank_account": r"^(AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|HU|IE|IT|LU|NL|NO|PL|PT|RO|SE|SI|SK)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(1|2[0-9]|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
    "local_phone": r"^\(?[2-9][0-9]{2}",
    "social_number": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|255)",
}
LABELERS = ("pattern", "gazetteer", "context")


def _luhn(match: Column) -> Column:
    """Whether the digits of a card number pass the Luhn check."""
    digits = F.split(F.reverse(F.regexp_replace(match, "[^0-9]", "")), "")
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2))
    return F.aggregate(F.transform(digits, value), F.lit(0), lambda a, x: a + x) % 10 == 0


def _strict(kind: str, match: Column) -> Column:
    """What a match of a base pattern must fulfil besides, to stand."""
    n_digits = F.char_length(F.regexp_replace(match, "[^0-9]", ""))
    if kind == "ip":
        return match.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$")
    if kind == "card":
        return F.when(n_digits <= 19, _luhn(match)).otherwise(False)
    return n_digits.between(10, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, kind: str, needs: str, pattern: str) -> Column:
    """All matches of a pattern in a text: kind, start, end, match, and the text just before."""
    def located(gaps: Column) -> Column:
        found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m, i: F.struct(
            F.char_length(F.get(gaps, i)).alias("gap"), F.char_length(m).alias("size"), m.alias("match"),
            F.lower(F.right(F.get(gaps, i), F.lit(40))).alias("before")))
        ends = lambda ms: running_sums(F.transform(ms, lambda m: m["gap"] + m["size"]))
        return let(found, lambda ms: let(ends(ms), lambda at: F.transform(ms, lambda m, i: F.struct(
            (F.get(at, i) - m["size"]).alias("start"), F.get(at, i).alias("end"), m["match"].alias("match"), m["before"].alias("before")))))

    spans = F.when(text.rlike(needs), let(F.split(text, pattern, -1), located))
    return F.transform(F.coalesce(spans, F.expr("cast(array() as array<struct<start:int,end:int,match:string,before:string>>)")),
                       lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"),
                                          s["end"].alias("end"), F.lit(kind).alias("kind"), s["match"].alias("match"), s["before"].alias("before")))


def _vote(kind: str, s: Column) -> list[Column]:
    """1: personal data, -1: not, 0: no opinion; one vote for each of ``LABELERS``."""
    digits = F.regexp_replace(s["match"], "[^0-9]", "")
    dull = digits.rlike(r"^([0-9])\1{6,}|0123456|1234567|9876543")
    pattern = F.when(dull, -1).when(F.lit(kind in BASE), 1).otherwise(0)
    gazetteer = F.when(s["match"].rlike(GAZETTEER[kind]), 1).otherwise(-1)
    context = F.when(s["before"].rlike(CUES), 1).when(s["before"].rlike(DENIALS), -1).otherwise(0)
    return [pattern, gazetteer, context]


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs``, its text replaced by ``candidates``: spans with their votes and shape."""
    body = F.coalesce(F.col(text), F.lit(""))

    def judged(kind: str, needs: str, pattern: str) -> Column:
        spans = F.filter(_matches(body, kind, needs, pattern), lambda s: _strict(kind, s["match"]))
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), s["kind"].alias("kind"),
            F.array(*_vote(kind, s)).alias("votes"),
            F.struct(s["match"].rlike(r"[\x20().-]").alias("grouped"), s["before"].rlike(r"[\x20\n(:<]$|^$").alias("apart")).alias("shape")))

    both = F.concat(*[judged(k, *p) for k, p in {**BASE, **LOOSE}.items()])
    return docs.withColumn("candidates", F.array_sort(both)).drop(text)


def labeler_reliability(patterns: list[tuple[str, tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """The probability that each vote pattern is personal data, by expectation-maximisation.

    ``patterns`` has (kind, votes, count). Each labeler has its own distribution of votes given the
    true class, shared by all kinds, and each kind its own share of true spans. Counts get 1 added, so
    a vote never seen is unlikely, not impossible. It starts from the majority of votes.
    """
    belief = [0.5 + 0.45 * max(-1, min(1, sum(v))) for _, v, _ in patterns]
    for _ in range(rounds):
        prior, given = {}, {}
        for (kind, votes, n), p in zip(patterns, belief, strict=True):
            for truth, weight in ((1, p * n), (0, (1 - p) * n)):
                prior[kind, truth] = prior.get((kind, truth), 1) + weight
                for labeler, vote in enumerate(votes):
                    given[labeler, truth, vote] = given.get((labeler, truth, vote), 1) + weight
        total = {(k, t): sum(given.get((k, t, v), 1) for v in (-1, 0, 1)) for k in range(len(LABELERS)) for t in (0, 1)}
        odds = lambda kind, votes: log(prior[kind, 1] / prior[kind, 0]) + sum(
            log(given[k, 1, v] / total[k, 1]) - log(given[k, 0, v] / total[k, 0]) for k, v in enumerate(votes))
        belief = [1 / (1 + exp(-max(-30, min(30, odds(kind, votes))))) for kind, votes, _ in patterns]
    return belief


def _features(s: Column) -> list[Column]:
    votes = [F.when(s["votes"][k] == v, 1.0).otherwise(0.0) for k in range(len(LABELERS)) for v in (-1, 1)]
    return [*votes, s["shape"]["grouped"].cast("double"), s["shape"]["apart"].cast("double")]


def train_classifier(found: DataFrame) -> list[float]:
    """Weights of the final span classifier, its intercept last, from the candidates' vote patterns."""
    spans = found.select(F.explode("candidates").alias("s"))
    counts = spans.groupBy("s.kind", "s.votes", "s.shape").count().collect()  # at most a few hundred patterns
    if not counts:
        return [0.0] * (2 * len(LABELERS) + 3)
    belief = labeler_reliability([(r["kind"], tuple(r["votes"]), r["count"]) for r in counts])
    rows = [(r["votes"], r["shape"], float(truth), (p if truth else 1 - p) * r["count"] + 1e-6)
            for r, p in zip(counts, belief, strict=True) for truth in (0, 1)]
    table = found.sparkSession.createDataFrame(
        rows, "votes array<int>, shape struct<grouped:boolean,apart:boolean>, label double, weight double")
    table = table.withColumn("s", F.struct("votes", "shape")).withColumn("features", array_to_vector(F.array(*_features(F.col("s")))))
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(table)
    return [*map(float, model.coefficients.toArray()), float(model.intercept)]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs``, its text replaced by ``personal``: an array of (kind, start, end).

    Sorted by start, then in the order of ``KINDS``. Positions count code points; ends are exclusive.
    Matches of a base pattern that pass its check always stand; other candidates stand if the classifier
    gives them more than even odds and no base span overlaps them. Null or empty texts have no spans.
    Other columns pass through; ones named ``candidates`` or ``personal`` are replaced.
    """
    docs = docs.drop("candidates", "personal")
    found = write_table(find_candidates(docs, text), fresh_dir(docs.sparkSession, "personal-data"))
    *weights, intercept = train_classifier(found)
    likely = lambda s: reduce(lambda a, b: a + b, (w * f for w, f in zip(weights, _features(s), strict=True))) + intercept > 0
    keep = lambda s, sure: (s["order"] < len(BASE)) | likely(s) & ~F.exists(sure, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
    kept = let(F.filter("candidates", lambda s: s["order"] < len(BASE)), lambda sure: F.filter("candidates", lambda s: keep(s, sure)))
    return found.withColumn("personal", F.transform(kept, lambda s: F.struct(s["kind"], s["start"], s["end"]))).drop("candidates")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds, their digest, and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    base = F.filter("personal", lambda s: s["kind"].isin(*BASE))
    return find_personal_data(docs).select(
        "doc_id", *[count_kind("personal", k).alias(f"n_{k}") for k in BASE],
        F.sha2(join_spans(base), 256).alias("base_sha256"), join_spans(F.col("personal")).alias("spans"))
