"""Quality rules kept in a ledger of failure bits.

Each rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule. A policy is a set of rules, that is a mask: which
documents it keeps, and what each of its rules adds to it, are bitwise
operations on the ledger and need no text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: What makes a document fail each rule, over the measurements. A rule's place is its bit, so add new ones at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 20 * n_words",
    "capitals": "10 * n_capitals > 4 * word_chars",
}

#: Sets of rules by version. Versions stay as they are once documents were chosen by them.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "repeated_lines"),
    "v2": tuple(RULES),
}


def mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def kept_by(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside windows that occur twice or more; a word in several such windows counts once."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def count(order: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(order, i)["w"] == F.get(order, j)["w"], F.lit(False))
            again = F.filter(order, lambda _, i: same(i, i - 1) | same(i, i + 1))
            starts = F.array_sort(F.transform(again, lambda p: p["i"]))
            step = lambda done, at: F.struct(
                (done["n"] + F.least(at - done["last"], F.lit(WINDOW_WORDS))).alias("n"), at.alias("last")
            )
            none = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last"))
            return F.aggregate(starts, none, step, lambda done: done["n"])

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(placed, count))

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(_let(hashes, covered))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements, and ``failed``, a bit for each failed rule.

    ``n_words`` (between ASCII white space), ``word_chars`` (code points in
    words), ``n_symbols``, ``n_capitals`` (A-Z), ``n_lines`` (lines with a
    word), ``n_dup_lines`` (of those, equal to an earlier line) and
    ``n_repeat_words`` (words in five-word windows found twice or more). NULL
    texts measure as empty ones. Each row is measured by itself, whatever its
    id. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    without = lambda chars: F.length(F.translate("text", chars, ""))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.translate(line, " \t\x0b\f\r", "") != "")
    from_lines = _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    from_words = _let(
        F.array_remove(F.split("text", GAPS), ""),
        lambda x: F.struct(F.size(x).alias("n"), _repeat_words(x).alias("repeated")),
    )
    measured = (
        docs.select("doc_id", text.alias("text"))
        .select(
            "doc_id",
            from_words.alias("words"),
            from_lines.alias("lines"),
            without(" \t\n\x0b\f\r").alias("word_chars"),
            (F.length("text") - without(SYMBOLS)).alias("n_symbols"),
            (F.length("text") - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("n_capitals"),
        )
        .selectExpr(
            "doc_id",
            "cast(words.n as bigint) n_words",
            "cast(word_chars as bigint) word_chars",
            "cast(n_symbols as bigint) n_symbols",
            "cast(n_capitals as bigint) n_capitals",
            "cast(lines.all as bigint) n_lines",
            "cast(lines.all - lines.distinct as bigint) n_dup_lines",
            "cast(words.repeated as bigint) n_repeat_words",
        )
    )
    bits = [f"if({rule}, {1 << i}L, 0L)" for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", F.expr(" | ".join(bits)))


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that the policy would keep without it."""
    chosen = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    names = list(RULES)
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in POLICIES[policy]))
    return (
        ledger.groupBy(chosen.alias("failed"))
        .agg(F.count("*").alias("n"))
        .select("failed", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
        )
    )
