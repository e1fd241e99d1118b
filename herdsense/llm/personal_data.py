"""Personal data in texts: exact formats, plus candidates chosen by boosted trees.

Emails, IP addresses, payment cards and international phone numbers are found
by format and checked (number ranges, digit counts, Luhn).  Wide generators
propose further spans that may overlap those: anything around an at sign, long
digit groups, and long mixed strings.  Gradient-boosted trees score each
candidate from its format and the characters around it; a threshold per
generator, calibrated on documents held out from the fit, selects the rest.

The trees learn from the texts themselves: a candidate counts as personal when
it overlaps a checked span, or when a word such as ``token`` or ``password``
introduces it; the trees do not see those two signs.  They become plain column
expressions, so texts are scanned once and never leave the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdsense.llm.tables import documents, stored

#: Formats whose matches are checked, leftmost first.  Possessive quantifiers
#: and look-behinds keep long runs linear without changing any match.
CHECKED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators with high recall; their names are the kinds of the spans they add.
CANDIDATES = {
    "address": r"(?:\G|(?<![^\s<>()\[\],;]))[^\s<>()\[\],;@]++@[^\s<>()\[\],;@]++",
    "number": r"(?<![0-9A-Za-z])[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+",
}
KINDS = [*CHECKED, *CANDIDATES]
#: What a text must contain for a pattern to match at all; a digit for the others.
NEEDED = {"email": "@", "address": "@", "phone": "+"}
#: Words that introduce a credential, followed by an assignment.
INTRODUCED = r"(?i)(?:token|secret|passw(?:or)?d|api.?key|credential)s?[\"']?\s*[=:]\s*[\"']?$"

#: Share of selected candidates that must be personal on the calibration half.
PRECISION = 0.95
CONTEXT = 24


class Selector(NamedTuple):
    """Trees as nested (feature, threshold, left, right) tuples with their weights, and thresholds per generator."""

    trees: list[tuple[float, object]]
    thresholds: dict[str, float]


def _located(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Adds for each pattern an array of its matches: start, end (code points, exclusive), value, before, after."""
    names = list(docs.columns)
    docs = docs.withColumn("_digit", F.col("text").rlike("[0-9]"))

    def matches(kind: str) -> Column:
        possible = F.contains("text", F.lit(NEEDED[kind])) if kind in NEEDED else F.col("_digit")
        return F.when(possible, F.regexp_extract_all("text", F.lit(patterns[kind]), F.lit(0)))

    docs = docs.select("*", *(matches(k).alias(f"_m_{k}") for k in patterns))
    docs = docs.select("*", *(
        F.when(F.size(f"_m_{k}") > 0, F.split("text", p, -1)).alias(f"_p_{k}") for k, p in patterns.items()))

    def spans(kind: str) -> Column:
        found, parts = F.col(f"_m_{kind}"), F.col(f"_p_{kind}")

        def add(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(parts[i])
            end = start + F.length(found[i])
            span = F.struct(
                start.alias("start"), end.alias("end"), found[i].alias("value"),
                F.right(parts[i], F.lit(CONTEXT)).alias("before"), F.left(parts[i + 1], F.lit(2)).alias("after"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,value:string,before:string,after:string>>")
        first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        every = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), first, add, lambda s: s["spans"])
        return F.when(F.size(found) > 0, every).otherwise(none).alias(kind)

    return docs.select(*names, *(spans(k) for k in patterns))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    digits = F.split(F.reverse(_digits(value)), "")

    def worth(d: Column, i: Column) -> Column:
        twice = d.cast("int") * (1 + i % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(digits, worth), F.lit(0), lambda a, b: a + b) % 10 == 0


_CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))),
    "card": lambda v: F.length(_digits(v)).between(14, 19) & _luhn(v),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def checked_spans(docs: DataFrame) -> DataFrame:
    """Adds one array of checked spans per exact format, and ``base``: all of them."""
    found = _located(docs, CHECKED)

    def passing(kind: str) -> Column:
        return F.filter(kind, lambda s: _CHECKS[kind](s["value"]))

    found = found.withColumns({k: passing(k) for k in CHECKED})
    return found.withColumn("base", F.concat(*CHECKED))


def _features(span: Column, generator: int) -> list[Column]:
    """Format and surroundings of a candidate as numbers."""
    value, before = span["value"], span["before"]
    size = F.length(value)

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{pattern}]", ""))

    return [x.cast("double") for x in (
        size, count("0-9"), count("A-Za-z") / size, count("A-Z") / size, count(r" ()\-") / size, count("."),
        F.size(F.array_distinct(F.split(value, ""))), before.endswith("+"), before.rlike("[\"']$"),
        before.rlike(r"[^\s\"']$"), span["after"].rlike(r"^[^\s]"), F.lit(generator))]


def _candidates(docs: DataFrame, kinds: list[str]) -> DataFrame:
    """Adds ``candidates``: generator, start, end, whether a word introduces it, and its features."""

    def described(kind: str) -> Column:
        at = KINDS.index(kind)
        return F.transform(kind, lambda s: F.struct(
            F.lit(at).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
            s["before"].rlike(INTRODUCED).alias("introduced"), F.array(*_features(s, at)).alias("features")))

    found = _located(docs, {k: CANDIDATES[k] for k in kinds})
    return found.withColumn("candidates", F.concat(*(described(k) for k in kinds))).drop(*kinds)


def _overlaps(span: Column) -> Column:
    return F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))


def _tree(node) -> object:
    """A fitted tree node as nested tuples; a leaf is its prediction."""
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def _tree_column(tree: object, features: Column) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    at, threshold, left, right = tree
    return F.when(features[at] <= threshold, _tree_column(left, features)).otherwise(_tree_column(right, features))


def _probability(trees: list[tuple[float, object]], features: Column) -> Column:
    margin = sum((w * _tree_column(t, features) for w, t in trees), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))


def fit_selector(docs: DataFrame) -> Selector:
    """Fits the trees on one half of all documents and calibrates a threshold per generator on the other.

    Without candidates of both classes nothing is learnt, and no span is added.
    """
    half = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2))
    found = _candidates(checked_spans(docs.select("text", half.alias("half"))), list(CANDIDATES))
    # an outer explode: the filter that a plain one implies would search every text once more
    found = found.select("half", "base", F.explode_outer("candidates").alias("span")).filter(F.col("span").isNotNull())
    personal = _overlaps(F.col("span")) | F.col("span.introduced")
    table = stored(found.select("half", "span.rank", "span.features", personal.cast("double").alias("label")), "span-candidates")
    fit = table.filter("half = 0")
    if fit.select("label").distinct().count() < 2:
        return Selector([], {})
    ready = fit.withColumn("features", array_to_vector("features"))
    model: GBTClassificationModel = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, maxBins=32, seed=7).fit(ready)
    trees = [(w, _tree(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees, strict=True)]

    level = F.floor(_probability(trees, F.col("features")) * 100) / 100
    levels = table.filter("half = 1").groupBy("rank", level.alias("level")).agg(F.count("*").alias("n"), F.sum("label").alias("hits"))
    thresholds: dict[str, float] = {}
    sums = {kind: [0, 0.0] for kind in CANDIDATES}
    for rank, at, n, hits in levels.orderBy(F.desc("level")).collect():  # 101 levels per generator at most
        kind = KINDS[rank]
        if kind in sums:
            sums[kind][0] += n
            sums[kind][1] += hits
            if sums[kind][1] >= PRECISION * sums[kind][0]:
                thresholds[kind] = at
            else:
                del sums[kind]  # lower levels would select too much
    return Selector(trees, thresholds)


def find_personal_data(docs: DataFrame, selector: Selector) -> DataFrame:
    """Adds the checked spans per format, ``base``, and ``found``: all spans, each with start, rank of its kind, and end.

    Rows of ``docs`` (text; more columns stay as they are) keep their number.
    A null text is treated as empty and gets no spans.
    """
    kinds = [k for k in CANDIDATES if k in selector.thresholds]
    found = checked_spans(docs.withColumn("text", F.coalesce("text", F.lit(""))))

    def tagged(kind: str) -> Column:
        rank = F.lit(KINDS.index(kind))
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end")))

    def chosen(span: Column) -> Column:
        least = F.element_at(F.create_map(*(F.lit(x) for k in kinds for x in (KINDS.index(k), selector.thresholds[k]))), span["rank"])
        return ~_overlaps(span) & (_probability(selector.trees, span["features"]) >= least)

    if kinds:
        found = _candidates(found, kinds).withColumn("candidates", F.filter("candidates", chosen))
        added = F.transform("candidates", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))
        found = found.withColumn("added", added).drop("candidates")
    found = found.withColumn("base", F.array_sort(F.concat(*(tagged(k) for k in CHECKED))))
    every = F.array_sort(F.concat("base", "added")) if kinds else F.col("base")
    return found.withColumn("found", every).drop("added")


def _kind(span: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, KINDS)), span["rank"] + 1)


def redact(docs: DataFrame, selector: Selector) -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by its kind in brackets, such as ``[email]``.

    Overlapping spans are replaced once, by the kind of the first.  Null texts stay null.
    """
    names, original = docs.columns, F.col("text")
    found = find_personal_data(docs.select(F.struct(*names).alias("_row"), original), selector)

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        inside = span["start"] < state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(inside, state["out"]).otherwise(F.concat(state["out"], kept, F.lit("["), _kind(span), F.lit("]"))).alias("out"))

    def close(state: Column) -> Column:
        return F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))

    clean = F.aggregate("found", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, close)
    text = F.when(F.col("_row.text").isNull(), None).when(F.size("found") == 0, F.col("text")).otherwise(clean)
    return found.select(*(text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in names))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", _kind(s), s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts per exact format."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = find_personal_data(docs, fit_selector(docs))
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in CHECKED),
        F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("found").alias("spans"))
