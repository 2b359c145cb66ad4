"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and one failure bit
per rule; a policy is a named set of rules, applied afterwards as a bit mask. Changing a policy, or
asking what a single rule costs, therefore never reads the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from receiptflow.llm.text import documents, words

WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

#: Rule name -> condition under which a document fails it, over the ledger's measurements. A
#: rule's bit is its place in this list: append new rules, never reorder them.
RULES: dict[str, Column | str] = {
    "too_few_words": "n_words < 20",
    "repeats_itself": "100 * n_repeat_words > 30 * n_words",
    "mostly_symbols": "2 * n_symbols > n_words",
    "words_too_long": "word_chars > 40 * n_words",
    "repeats_lines": "2 * n_dup_lines > n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = list(RULES)
        return sum(1 << names.index(r) for r in self.rules)


BASE_POLICY = Policy("base", ("too_few_words", "repeats_itself"))
DEFAULT_POLICY = Policy("2026-01", tuple(RULES))


def _repeat_words(df: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words inside an 8-word window that occurs twice or more in the text.
    Windows are compared by a 64-bit hash. Only texts with a repeated window sort their hashes."""
    n = F.size("_w")
    df = df.withColumn("_h", F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(n - (WINDOW - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice("_w", i, WINDOW)))))
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_h")) < F.size("_h"),
        F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda p, k: F.get("_sorted", k)["h"] == p["h"]
    df = df.withColumn("_starts", F.sort_array(F.array_compact(F.transform(
        "_sorted", lambda p, k: F.when(same(p, k - 1) | same(p, k + 1), p["i"])))))
    covered = F.aggregate(
        F.transform("_starts", lambda s, k: F.least(
            F.lit(WINDOW), F.coalesce(s - F.get("_starts", k - 1), F.lit(WINDOW)))),
        F.lit(0), lambda acc, x: acc + x)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: `doc` (all of the input's columns as a struct, so no column name can
    clash), the measurements and `failed`, the bit mask of failed rules.

    A null or blank text has no words and fails `too_few_words`. Repeated rows are judged alike.
    """
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                     F.coalesce(docs["text"], F.lit("")).alias("_t"))
    df = df.withColumn("_w", words(F.col("_t")))
    df = df.withColumn("_lines", F.filter(F.split("_t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    df = _repeat_words(df).select(
        "doc",
        F.size("_w").cast("long").alias("n_words"),
        F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        F.regexp_count("_t", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words")
    failed = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0).cast("long"))
    # An expression that depends on the partition keeps the optimizer from copying all of the above
    # into a later filter on `failed` and evaluating it twice.
    return df.withColumn("failed", F.when(F.spark_partition_id() >= 0, failed))


def fails(policy: Policy) -> Column:
    """Whether a ledger row fails the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) != 0


def ablations(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and documents that only it
    rejects (those that would come back without it)."""
    hit = F.col("failed").bitwiseAND(F.lit(policy.mask))
    names = list(RULES)
    bits = {r: 1 << names.index(r) for r in policy.rules}
    counts = ledger.agg(*[c for r, b in bits.items() for c in (
        F.count_if(hit.bitwiseAND(F.lit(b)) != 0).alias(f"{r}_failed"),
        F.count_if(hit == b).alias(f"{r}_alone"))])
    rows = F.array(*[F.struct(F.lit(policy.version).alias("policy"), F.lit(r).alias("rule"),
                              F.col(f"{r}_failed").alias("n_failed"), F.col(f"{r}_alone").alias("n_only_here"))
                     for r in bits])
    return counts.select(F.inline(rows))


def keep_good(docs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The documents that pass the policy, with their columns as they came."""
    return rule_ledger(docs).where(~fails(policy)).select("doc.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict for every document."""
    return rule_ledger(documents(spark, data_dir)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE_POLICY).alias("base_failed"), (~fails(DEFAULT_POLICY)).alias("kept"), "failed")
