"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document, and its outcome is one bit of
``failures`` beside the measurements it used.  What a rule set rejects is
then a question of masks: a policy names the rules that count, old policies
can be replayed on the same ledger, and an ablation (what would be kept
without this rule?) is a sum over distinct bit patterns, not a new pass over
the texts.  Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]+"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Failure condition of each rule, in SQL over the measures; the position is the rule's bit and never changes.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "100 * n_symbols > 5 * word_chars"),
    ("duplicate_lines", "2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the rule set: the names of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard", tuple(name for name, _ in RULES))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it by name in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _twice(items: Column, same: Callable[[Column, Column], Column]) -> Column:
    """Items of a sorted array that equal the one before or after them."""
    return F.filter(items, lambda x, i: same(x, F.get(items, i + 1)) | same(x, F.get(items, i - 1)))


def repeated_words(words: Column, k: int = 3) -> Column:
    """Number of words in k-word windows that occur at least twice.

    A first pass packs 33 bits of each window's hash and its position into
    one number, so sorting makes equal windows neighbours at the price of
    plain numbers.  The few windows it finds are compared by their whole
    hash, and overlapping ones count their words once.
    """
    low = (1 << 31) - 1

    def hashed(w: Column, at: Column, first: Column | None = None) -> Column:
        return F.xxhash64(F.get(w, at) if first is None else first, *(F.get(w, at + j) for j in range(1, k)))

    def covered(w: Column, near: Column) -> Column:
        at = lambda x: x.bitwiseAND(F.lit(low)).cast("int")
        exact = F.sort_array(F.transform(near, lambda x: F.struct(hashed(w, at(x)).alias("h"), at(x).alias("at"))))
        starts = _let(exact, lambda e: F.sort_array(F.transform(
            _twice(e, lambda x, y: x["h"] == y["h"]), lambda x: x["at"])))
        return _let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(k), F.coalesce(F.get(p, i + 1) - x, F.lit(k)))),
            F.lit(0), lambda a, b: a + b))

    packed = lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - (k - 1), F.lit(0))), lambda x, i: hashed(
        w, i, x).bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("bigint")))
    return _let(words, lambda w: _let(F.sort_array(packed(w)), lambda s: covered(w, _twice(
        s, lambda x, y: F.shiftrightunsigned(x.bitwiseXOR(y), 31) == 0))))


def measures(text: Column) -> Column:
    """Struct of the measures of a text; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^ \t-\r]")))
    symbols = F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))

    def counted(words: Column, lines: Column) -> Column:
        counts = (F.size(words), F.char_length(F.array_join(words, "")), symbols, F.size(lines),
                  F.size(lines) - F.size(F.array_distinct(lines)), repeated_words(words))
        return F.struct(*(c.cast("bigint").alias(name) for c, name in zip(counts, MEASURES)))

    return _let(F.array_remove(F.split(text, SPACE), ""), lambda words: _let(lines, lambda held: counted(words, held)))


def ledger(docs: DataFrame) -> DataFrame:
    """(doc_id, measures..., failures): each rule's outcome as one bit, per row.

    A null or empty text has all counts 0 and fails ``few_words``.  Repeated
    rows stay; columns other than doc_id and text are ignored.
    """
    measured = docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, fails) in enumerate(RULES)]
    return measured.withColumn("failures", sum(bits[1:], bits[0]))


def passes(policy: Policy) -> Column:
    """Whether a ledger row is kept under a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policies: tuple[Policy, ...] = (BASE, STANDARD)) -> DataFrame:
    """(version, rule, failed, only): what each rule of each policy rejects.

    ``failed`` counts documents that fail the rule, ``only`` those that no
    other rule of the policy rejects, which dropping the rule would keep.
    """
    patterns = entries.groupBy("failures").count()
    cases = [F.struct(F.lit(p.version).alias("version"), F.lit(rule).alias("rule"),
                      F.lit(p.mask).alias("mask"), F.lit(Policy("", (rule,)).mask).alias("bit"))
             for p in policies for rule in p.rules]
    return (patterns.select("failures", "count", F.explode(F.array(*cases)).alias("case"))
            .select("case.*", "failures", "count").groupBy("version", "rule")
            .agg(F.sum(F.expr("if(failures & bit != 0, count, 0)")).alias("failed"),
                 F.sum(F.expr("if(failures & mask = bit, count, 0)")).alias("only")))


def quality_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Ledger of the ``documents`` table with the verdicts of both policies."""
    return ledger(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"), "failures", "n_lines")


def keep_good(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Rows of ``docs`` whose text passes the policy, with the columns they had."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), measures(F.col("text")).alias("m")).select("row", "m.*")
    failed = " OR ".join(f"({fails})" for name, fails in RULES if name in policy.rules)
    return whole.filter(f"NOT ({failed})").select("row.*")
