"""Find and redact personal data: mail and IP addresses, card and phone numbers.

Strict patterns with validity checks give the base spans. Generators of high
recall propose more spans, which may overlap. Boosted trees judge each by its
format and its surroundings. They learn from the base spans, rewritten without
the marks that gave them away (a phone number without its plus, a mail address
spelled out), against the proposals that hold no base span. Some of those are
personal data too, so each way to rewrite a kind weighs as much as all its
other proposals: a form then
scores at least one half unless it is rarer among rewritten spans than among
the other proposals. Everything runs as SQL expressions inside the scan.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.sources.tables import read_table

#: Documents with candidates that the trees are fitted on at most.
FIT_ROWS = 5000
#: Proposals are added from this score on. One half is what a form gets that is just
#: as common on both sides, as it is where every proposal is personal data.
LEAST_SCORE = 0.45
KINDS = ("email", "ip", "card", "phone")

# Each pattern starts where a run of its first characters starts, or where the match before ended, and
# never gives characters back; the matches are the same, but long runs take linear time and no stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: How "@" and "." may be spelled out, and what may stand for the plus of a phone number or its country code.
SPELLINGS = ((" (at) ", " (dot) "), ("(at)", "(dot)"), (" [at] ", " [dot] "), ("[at]", "[dot]"), (" @ ", "."))
PREFIXES = ((r"^\+", ""), (r"^\+", "00"), (r"^\+[0-9]{1,2}[\x20.-]*", ""), (r"^\+[0-9]{1,2}[\x20.-]*", "0"))
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
#: Proposals: written-out mail addresses, groups of digits with any separators, and digits in a row.
GENERATORS = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++",
    r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,3}[0-9]){6,}+",
    r"(?<![0-9])[0-9]{9,}+",
)


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, hit) of all matches, counted in characters."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.char_length(g))
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,hit:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.char_length(pair["hit"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["hit"].alias("hit")))).alias("found"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda p: p["hit"].isNotNull())
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s["found"])


def _luhn(digits: Column) -> Column:
    def digit(i: Column) -> Column:
        d = F.substr(digits, F.char_length(digits) - i, F.lit(1)).cast("int") * (i % 2 + 1)
        return F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), lambda a, i: a + digit(i)) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]+", "")
    n = F.char_length(digits)
    return {"email": F.lit(True), "ip": F.regexp_like(hit, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
            "card": F.when(n.between(13, 19), _luhn(digits)).otherwise(F.lit(False)), "phone": n.between(9, 15)}[kind]


def with_base_spans(rows: DataFrame) -> DataFrame:
    """Add ``base``: valid strict matches in the column ``text``, by kind and start."""
    telling = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}

    def spans(number: int, kind: str) -> Column:
        hits = F.when(telling.get(kind, F.lit(True)), matches(F.col("text"), PATTERNS[kind]))
        return F.transform(F.filter(hits, lambda m: _valid(kind, m["hit"])), lambda m: F.struct(
            F.lit(number).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    found = [spans(i, k) for i, k in enumerate(KINDS)]
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return rows.withColumn("base", F.concat(*[F.coalesce(f, none) for f in found]))


def _features(text: Column, m: Column) -> list[Column]:
    """Format of a proposal, and what stands around it."""
    hit, count = m["hit"], lambda p: F.regexp_count(m["hit"], F.lit(p))
    before = F.substr(text, F.greatest(m["start"] - 11, F.lit(1)), F.least(m["start"], F.lit(12)))
    after = F.substr(text, m["end"] + 1, F.lit(2))
    like = lambda c, p: F.regexp_like(c, F.lit(p)).cast("int")
    return [count("[0-9]"), F.char_length(hit), count(r"\."), count("-"), count(" "), count(r"[()]"), count("@"),
            count("[A-Za-z]"), like(hit, r"^\+"), like(hit, r"^\("), like(before, r"[\p{L}]$"), like(before, r"[.,:;=#/$]\x20?$"),
            like(before, r"(?i)(?:tel|fon|phone|call|mail|card|visa|addr|ip)"), like(after, r"^[\p{L}]"), like(after, r"^[.,/-]?[0-9]")]


def _kind(hit: Column) -> Column:
    return (F.when(F.regexp_like(hit, F.lit("[@A-Za-z]")), 0).when(F.regexp_like(hit, F.lit(r"^[0-9]+(?:\.[0-9]+){3}$")), 1)
            .when(F.regexp_count(hit, F.lit("[0-9]")) >= 13, 2).otherwise(3))


def _rewritten(kind: Column, hit: Column) -> Column:
    """Other ways to write a base span, without what the strict patterns look for."""
    spelled = [F.replace(F.replace(hit, F.lit("."), F.lit(dot)), F.lit("@"), F.lit(at)) for at, dot in SPELLINGS]
    phone = [F.regexp_replace(hit, start, new) for start, new in PREFIXES]
    return F.when(kind == 0, F.array(*spelled)).when(kind == 3, F.array(*phone)).otherwise(F.array(hit))


def _rewritten_features(b: Column) -> Column:
    """Kind and features of each rewritten form of a base span, in its surroundings."""
    text = F.col("text")
    before = F.substr(text, F.greatest(b["start"] - 11, F.lit(1)), F.least(b["start"], F.lit(12)))
    after = F.substr(text, b["end"] + 1, F.lit(2))

    def described(hit: Column) -> Column:
        m = {"hit": hit, "start": F.char_length(before), "end": F.char_length(before) + F.char_length(hit)}
        return F.struct(b["kind"].alias("kind"), F.array(*[f.cast("double") for f in _features(F.concat(before, hit, after), m)]).alias("f"))
    return F.transform(_rewritten(b["kind"], F.substr(text, b["start"] + 1, b["end"] - b["start"])), described)


def with_proposals(rows: DataFrame) -> DataFrame:
    """Add ``proposals`` to texts with base spans: what the generators find, its kind, features and whether it holds a base span."""
    found = F.concat(*[matches(F.col("text"), g) for g in GENERATORS])
    touches = lambda m: F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    some = F.regexp_like("text", F.lit(r"[0-9@]|\(at\)|\[at\]"))
    return rows.withColumn("proposals", F.when(some, F.transform(found, lambda m: F.struct(
        _kind(m["hit"]).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
        F.array(*[f.cast("double") for f in _features(F.col("text"), m)]).alias("f"), touches(m).alias("known")))))


class SpanJudge:
    """Boosted trees as an SQL expression."""

    def __init__(self, model: GBTClassificationModel):
        self.model = model

    def score(self, f: Column) -> Column:
        def walk(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(float(node.prediction()))
            split = node.split()
            return F.when(F.get(f, F.lit(split.featureIndex())) <= split.threshold(), walk(node.leftChild())).otherwise(walk(node.rightChild()))
        total = sum((walk(t._call_java("rootNode")) * w for t, w in zip(self.model.trees, self.model.treeWeights)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * total))


def fit_judge(docs: DataFrame) -> SpanJudge | None:
    """Fit on up to FIT_ROWS documents; without examples of both classes there is nothing to learn.

    Proposals of a kind that has no base span are no examples, as nothing tells what they are.
    """
    rows = docs.select("doc_id", "text").where(F.regexp_like("text", F.lit(r"[0-9]{3}|@")))
    chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS).distinct()
    found = with_proposals(with_base_spans(rows.join(F.broadcast(chosen), "doc_id", "left_semi")))
    other = F.transform(F.filter("proposals", lambda p: ~p["known"]), lambda p: F.struct(p["kind"].alias("kind"), p["f"].alias("f"), F.lit(0.0).alias("label")))
    known = F.transform(F.flatten(F.transform("base", _rewritten_features)), lambda p: F.struct(p["kind"].alias("kind"), p["f"].alias("f"), F.lit(1.0).alias("label")))
    none = F.array().cast("array<struct<kind:int,f:array<double>,label:double>>")
    examples = found.select(F.explode(F.concat(F.coalesce(other, none), F.coalesce(known, none))).alias("p")).select("p.*").cache()
    counts = {(r["kind"], r["label"]): r["count"] for r in examples.groupBy("kind", "label").count().collect()}
    usable = {k: n for k, n in counts.items() if (k[0], 1.0) in counts}
    if len({label for _, label in usable}) < 2:
        examples.unpersist()
        return None
    weight, ways = F.lit(None).cast("double"), {(0, 1.0): len(SPELLINGS), (3, 1.0): len(PREFIXES)}
    for (kind, label), n in usable.items():
        weight = F.when((F.col("kind") == kind) & (F.col("label") == label), 1000.0 * ways.get((kind, label), 1) / n).otherwise(weight)
    width = len(_features(F.lit(""), {"hit": F.lit(""), "start": F.lit(0), "end": F.lit(0)}))
    names = [f"f{i}" for i in range(width)]
    weighed = VectorAssembler(inputCols=names, outputCol="features").transform(
        examples.withColumn("weight", weight).where("weight is not null").select(
            "label", "weight", *[F.get("f", F.lit(i)).alias(n) for i, n in enumerate(names)]))
    judge = SpanJudge(GBTClassifier(maxIter=10, maxDepth=3, seed=3, weightCol="weight").fit(weighed))
    examples.unpersist()
    return judge


def with_personal_data(rows: DataFrame, judge: SpanJudge | None) -> DataFrame:
    """Add ``base`` and ``spans`` (kind number, start, end) for the column ``text``.

    Null and empty texts have no spans. Added spans never touch a base span;
    of added spans that overlap, the one with the best score stays.
    """
    rows = with_base_spans(rows)
    if judge is None:
        return rows.withColumn("spans", F.col("base"))
    scored = lambda p: F.struct(judge.score(p["f"]).alias("score"), p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"))
    better = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"]) & (
        F.struct(a["score"], a["end"] - a["start"], -a["start"], -a["kind"]) > F.struct(b["score"], b["end"] - b["start"], -b["start"], -b["kind"]))
    rows = with_proposals(rows).withColumn("likely", F.filter(
        F.transform(F.filter("proposals", lambda p: ~p["known"]), scored), lambda s: s["score"] >= LEAST_SCORE))
    added = F.transform(F.filter(F.array_distinct("likely"), lambda s: ~F.exists("likely", lambda o: better(o, s))),
                        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.withColumn("spans", F.array_sort(F.concat("base", F.coalesce(added, F.array().cast("array<struct<kind:int,start:int,end:int>>"))))
                           ).drop("proposals", "likely")


def redact(docs: DataFrame, judge: SpanJudge | None) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in brackets; overlapping spans count once."""
    rows = with_personal_data(docs.select(F.struct("*").alias("row"), F.col("text").alias("text")), judge)
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def step(state: Column, s: Column) -> Column:
        gap = F.substr("text", state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["parts"], F.when(
            s["start"] >= state["at"], F.array(gap, F.get(names, s["kind"]))).otherwise(F.array().cast("array<string>"))).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(by_start, start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(F.col("text"), s["at"] + 1)))
    return rows.select(F.col("row").withField("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))).alias("row")).select("row.*")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of strictly matched personal data in every document, and the places of all that was found."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    written_out = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return with_personal_data(docs, fit_judge(docs)).select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(written_out("base"), 256).alias("base_sha256"), written_out("spans").alias("spans"))
