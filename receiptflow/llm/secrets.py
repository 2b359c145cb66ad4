"""Secret scans through a trigram index.

For every rule the three-letter sequences that each match must contain are derived from its regular
expression, as alternatives of trigram sets. An inverted index over just those trigrams names the
documents that can match a rule, and only they are searched with the expression itself. A rule
without mandatory trigrams is searched everywhere. Everything runs in Spark SQL functions.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from receiptflow.llm.text import documents


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of `pattern`, dropped where `group` is shorter than `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The rules every scan reports. A greedy run of one character class is written with its least
#: length inside the pattern, which finds the same spans.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Further published key formats. A private key goes up to its last line, or as far as the lines look
#: like one if that is missing.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                        r"(?:[A-Za-z0-9+/=:,.\s-]*?-----END [A-Z ]*PRIVATE KEY-----|[A-Za-z0-9+/=\r\n]*)"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES

GAP = "\0"
MOST_READINGS = 512


def _readings(tree) -> set[str]:
    """Lower-case texts that the matches of an expression spell out, GAP standing for anything."""
    found = {""}
    for op, arg in tree:
        name = str(op)
        if name == "LITERAL":
            step = {chr(arg).lower()}
        elif name == "IN" and len(arg) <= 8 and all(str(o) == "LITERAL" for o, _ in arg):
            step = {chr(c).lower() for _, c in arg}
        elif name == "SUBPATTERN":
            step = _readings(arg[-1])
        elif name == "BRANCH":
            step = set().union(*(_readings(b) for b in arg[1]))
        elif name == "MAX_REPEAT" and arg[:2] == (0, 1):
            step = {""} | _readings(arg[2])
        elif name == "MAX_REPEAT" and arg[0] >= 1:
            step = {r + GAP for r in _readings(arg[2])}
        else:
            step = {GAP}
        if len(found) * len(step) > MOST_READINGS:
            step = {GAP}
        found = {a + b for a, b in itertools.product(found, step)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Trigram sets of which every matching text holds at least one in full (compared in lower
    case); empty if some match need not hold any trigram."""
    sets = {frozenset(r[i:i + 3] for i in range(len(r) - 2) if GAP not in r[i:i + 3])
            for r in _readings(regex_tree.parse(pattern))}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def trigram_postings(docs: DataFrame, grams: list[str]) -> DataFrame:
    """Inverted index (gram, doc_id) over the given trigrams of the lower-cased texts."""
    held = F.array_compact(F.array(*[F.when(F.contains("_t", F.lit(g)), F.lit(g)) for g in grams]))
    return (docs.select("doc_id", F.lower("text").alias("_t")).select("doc_id", held.alias("_g"))
            .select("doc_id", F.explode("_g").alias("gram")))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per document that can match an indexed rule: doc_id and the rules' kinds."""
    terms = [(r.kind, n, g, len(s)) for r in rules for n, s in enumerate(trigram_query(r.pattern)) for g in sorted(s)]
    table = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(n).alias("reading"), F.lit(g).alias("gram"),
                               F.lit(size).alias("size")) for k, n, g, size in terms])
    queries = docs.sparkSession.range(1).select(F.inline(table))
    return (trigram_postings(docs, sorted({g for _, _, g, _ in terms})).join(F.broadcast(queries), "gram")
            .groupBy("doc_id", "kind", "reading").agg(F.count_distinct("gram").alias("n"), F.first("size").alias("size"))
            .where("n = size").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Spans of one rule in code points, end exclusive. Matches and the pieces between them give
    the positions: each match starts where the pieces and matches before it end."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.split(text, rule.pattern)
    steps = F.zip_with(matches, F.slice(pieces, F.lit(1), F.size(matches)), lambda m, p: F.length(m) + F.length(p))
    ends = F.aggregate(steps, F.array(F.lit(0)), lambda acc, n: F.array_append(acc, F.element_at(acc, -1) + n))
    spans = F.transform(matches, lambda m, i: F.struct(
        (F.get(ends, i + 1) - F.length(m)).alias("start"), F.lit(place).alias("place"),
        F.get(ends, i + 1).alias("end"), F.lit(rule.kind).alias("kind")))
    if rule.group:
        sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
        spans = F.filter(spans, lambda s, i: F.get(sizes, i) >= rule.least)
    return spans


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: `doc` (the input's columns as a struct) and `spans`, every match as
    (start, place, end, kind) in order of start and then of the rules.

    A null text is empty. Rows that repeat a doc_id share candidates but are searched one by one.
    An empty table gives an empty result."""
    found = candidates(docs, rules).select(F.col("doc_id").alias("_id"), "kinds")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    df = rows.join(found, F.col("doc.doc_id").eqNullSafe(F.col("_id")), "left")
    df = df.select("doc", "kinds", F.coalesce("doc.text", F.lit("")).alias("_t"))
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    each = []
    for place, rule in enumerate(rules):
        possible = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        each.append(F.when(possible & F.col("_t").rlike(rule.pattern), _spans(F.col("_t"), rule, place)).otherwise(none))
    return df.select("doc", F.sort_array(F.concat(*each)).alias("spans"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every found span replaced by a mask (one for overlapping spans)."""
    df = scan_secrets(docs, rules).withColumn("_t", F.col("doc.text"))
    reached = lambda i: F.coalesce(F.array_max(F.transform(F.slice("spans", F.lit(1), i), lambda s: s["end"])), F.lit(0))
    parts = F.transform("spans", lambda s, i: F.when(s["start"] >= reached(i), F.concat(
        F.substring(F.col("_t"), reached(i) + 1, s["start"] - reached(i)), F.lit(mask))).otherwise(""))
    clean = F.when(F.size("spans") == 0, F.col("_t")).otherwise(F.concat(
        F.array_join(parts, ""), F.substring(F.col("_t"), reached(F.size("spans")) + 1, F.length("_t"))))
    return df.select("doc", clean.alias("_clean")).select(
        *[F.col("_clean").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of the base spans, all spans."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(documents(spark, data_dir)).select(
        "doc.doc_id", *[count(r.kind) for r in BASE_RULES],
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
