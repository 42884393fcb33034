"""Quality rules as a ledger: each rule is evaluated once per document and leaves one bit.

The ledger keeps the measurements and a bitmask of failed rules, so that a policy (a named
set of rules) is applied, or replaced by a later version, without reading texts again.
Everything is built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


@dataclass(frozen=True)
class Rule:
    """A document fails the rule where the SQL condition over the measurements is true."""

    name: str
    fails: str


# The order fixes each rule's bit; append new rules at the end.
RULES = (
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
)
POLICIES = {
    "base": ("too_few_words", "repeated_words"),
    "v1": ("too_few_words", "repeated_words", "symbols", "duplicate_lines", "short_words", "long_words"),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW words that the same text holds twice or more."""

    def among(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda s: _covered(F.array_sort(F.transform(F.filter(
            s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"]))))

    def _covered(starts: Column) -> Column:
        return _let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(
        _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(among(w))))


def ledger(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: doc_id, the measurements, and `failed`, a bit for each failed rule.

    A null text counts as an empty one: no words, one line.  Repeated rows are judged each on
    their own, other columns are not read, and an empty table gives an empty ledger.  Windows
    are compared by a 64-bit hash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = _let(text, lambda t: _let(_words(t), lambda w: _let(F.split(t, "\n"), lambda lines: _let(
        F.filter(lines, lambda line: F.btrim(line, F.lit(BLANKS)) != ""), lambda filled: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.translate(t, BLANKS, "")).cast("long").alias("word_chars"),
            (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size(filled) - F.size(F.array_distinct(filled))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"))))))
    bits = [F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return (documents.select("doc_id", measured.alias("m")).select("doc_id", *[F.col("m")[c].alias(c) for c in MEASUREMENTS])
            .withColumn("failed", failed))


def mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    places = {rule.name: k for k, rule in enumerate(rules)}
    return sum(1 << places[name] for name in names)


def passes(names: Sequence[str], rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row fails none of the named rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(names, rules))) == 0


def ablation(table: DataFrame, names: Sequence[str], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects.

    Documents are first counted per bitmask, so that the rules are compared over a few rows.
    """
    policy = mask(names, rules)
    counts = table.groupBy(F.col("failed").bitwiseAND(F.lit(policy)).alias("failed")).count()
    each = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask([n], rules)).cast("long").alias("bit")) for n in names])
    return (counts.withColumn("r", F.explode(each)).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only")))
