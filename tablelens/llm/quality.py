"""Quality rules learned from labelled documents, as an ordered list of conditions.

Each document gets a few statistics. From those of labelled documents, sequential covering
learns rules that reject: a rule grows by the threshold condition that best separates the
poor documents still uncovered from the good ones, is pruned on labels held back from
growing, and is kept only if it is precise there. The learned list becomes one Spark
expression, read from the top like any hand-written set of rules.

Learning reads counts per statistic, threshold and label, summed by Spark, so the number of
labels is not limited.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.staging import staged
from tablelens.llm.texts import words
from tablelens.sources.feeds import read_table

#: Statistics that rules may use, as SQL over the counts of ``text_statistics``.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "exclaim_share": "n_exclaims / greatest(n_words, 1)",
}
CUTS = 24  # thresholds tried per statistic
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.97  # of a rule, on all labels that it covers
MIN_COVERED = 3

BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Condition:
    """A threshold on one statistic."""

    feature: str
    above: bool
    cut: float

    def sql(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut!r}D"


def _count_of(text: Column, others: str) -> Column:
    """Characters left in ``text`` without those that match ``others``."""
    return F.char_length(F.regexp_replace(text, others, "")).cast("long")


def text_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, the counts and the ``FEATURES`` of every row of ``docs``.

    A null text has no words. ``n_repeat_words`` counts the words in windows of five words
    that occur twice or more in the text; only texts with such a window sort theirs.
    """
    text = F.col("text")
    counted = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .withColumn("w", words(text))
        .withColumn("lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .select(
            "id",
            "w",
            F.size("w").cast("long").alias("n_words"),
            F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
            _count_of(text, r"[^#*$%&|<>]+").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _count_of(text, r"\P{Lu}+").alias("n_capitals"),
            _count_of(text, "[^!]+").alias("n_exclaims"),
        )
    )
    starts = F.when(F.col("n_words") >= 5, F.sequence(F.lit(0), F.col("n_words").cast("int") - 5))
    repeats = (
        counted.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(5)])))
        .drop("w")
        .withColumn(
            "sorted",
            F.when(
                F.size("windows") > F.size(F.array_distinct("windows")),
                F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ),
        )
        .drop("windows")
        .withColumn(
            "places",
            F.expr(
                "array_sort(transform(filter(sorted, (x, k) -> x.h <=> get(sorted, k - 1).h OR x.h <=> get(sorted, k + 1).h), x -> x.i))"
            ),
        )
        .drop("sorted")
        .withColumn(
            "n_repeat_words",
            F.expr("coalesce(aggregate(transform(places, (p, k) -> least(5, coalesce(get(places, k + 1) - p, 5))), 0L, (a, b) -> a + b), 0L)"),
        )
        .drop("places")
    )
    return repeats.withColumns({name: F.expr(sql) for name, sql in FEATURES.items()})


def _gain(poor: int, good: int, all_poor: int, all_good: int) -> float:
    """How much a condition raises the share of poor documents, times those it keeps."""
    if not poor:
        return 0.0
    return poor * (log2(poor / (poor + good)) - log2(all_poor / (all_poor + all_good)))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[float, Condition | None]:
    """The condition with the highest gain over the labelled ``rows``."""
    bins = F.array(
        *[
            F.struct(F.lit(name).alias("feature"), F.expr(f"size(filter(array({','.join(f'{c!r}D' for c in values)}), c -> {name} > c))").alias("bin"))
            for name, values in cuts.items()
        ]
    )
    counts: dict[str, dict[int, list[int]]] = {name: {} for name in cuts}
    per_bin = rows.select("poor", F.inline(bins)).groupBy("feature", "bin").agg(F.sum("poor").alias("p"), F.count("*").alias("n"))
    for r in per_bin.collect():  # statistics x thresholds
        counts[r["feature"]][r["bin"]] = [r["p"], r["n"] - r["p"]]
    best: tuple[float, Condition | None] = (1e-9, None)
    for name, values in cuts.items():
        poor, good = (sum(c[k] for c in counts[name].values()) for k in (0, 1))
        below = [0, 0]
        for k, cut in enumerate(values):
            below = [b + c for b, c in zip(below, counts[name].get(k, [0, 0]))]
            for above, (p, g) in ((False, below), (True, (poor - below[0], good - below[1]))):
                gain = _gain(p, g, poor, good)
                if gain > best[0]:
                    best = (gain, Condition(name, above, cut))
    return best


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Rules that reject, best first, from rows with ``FEATURES``, ``poor`` (0 or 1) and
    ``fold`` (0: growing, 1: pruning). Without poor rows there are no rules."""
    spread = [k / (CUTS + 1) for k in range(1, CUTS + 1)]
    # thresholds from poor and good rows alike, so that a rare kind of either gets its own
    asked = [F.percentile_approx(F.when(F.col("poor") == y, F.col(name)), spread, 10_000).alias(f"{name}_{y}") for name in FEATURES for y in (0, 1)]
    found = labelled.agg(*asked).first()
    cuts = {name: sorted({*(found[f"{name}_0"] or []), *(found[f"{name}_1"] or [])}) for name in FEATURES}
    cuts = {name: values for name, values in cuts.items() if values}
    rules: list[list[Condition]] = []
    left = labelled
    while cuts and len(rules) < MAX_RULES:
        rule: list[Condition] = []
        rows = left.where("fold = 0")
        while len(rule) < MAX_CONDITIONS:
            _, condition = _best_condition(rows, cuts)
            if condition is None:
                break
            rule.append(condition)
            rows = rows.where(condition.sql())
        if not rule:
            break
        rule = _prune(left, rule)
        if not rule:
            break
        rules.append(rule)
        left = left.where(f"NOT ({_all_of(rule)})")
    return rules


def _all_of(rule: list[Condition]) -> str:
    return " AND ".join(c.sql() for c in rule)


def _prune(left: DataFrame, rule: list[Condition]) -> list[Condition]:
    """The shortest beginning of ``rule`` that is as good as any on the held-back labels;
    empty if it is not precise or covers next to nothing."""
    sums = [
        F.sum(F.expr(f"int({_all_of(rule[:k])} AND poor = {y}{fold})")).alias(f"{name}{k}_{y}")
        for k in range(1, len(rule) + 1)
        for y in (0, 1)
        for name, fold in (("held", " AND fold = 1"), ("all", ""))
    ]
    n = left.agg(*sums).first()
    fit = [
        k
        for k in range(1, len(rule) + 1)
        if n[f"all{k}_1"] >= max(MIN_COVERED, MIN_PRECISION * (n[f"all{k}_1"] + n[f"all{k}_0"]))
    ]
    if not fit:
        return []
    worth = {k: (n[f"held{k}_1"] - n[f"held{k}_0"]) / max(n[f"held{k}_1"] + n[f"held{k}_0"], 1) for k in fit}
    return rule[: max(fit, key=lambda k: (worth[k], -k))]


def verdict(rules: list[list[Condition]]) -> Column:
    """True for documents that no rule rejects: an ordered conditional expression."""
    if not rules:
        return F.lit(True)
    listed = F.when(F.expr(_all_of(rules[0])), F.lit(False))
    for rule in rules[1:]:
        listed = listed.when(F.expr(_all_of(rule)), F.lit(False))
    return listed.otherwise(F.lit(True))


def rules_from_labels(rows: DataFrame, labels: DataFrame, id_col: str) -> list[list[Condition]]:
    """Rules learned from the ``text_statistics`` of the documents that ``labels`` names."""
    marks = labels.where("quality IN (0, 1)").select(F.col(id_col).alias("id"), (1 - F.col("quality")).alias("poor"))
    fold = F.when(F.pmod(F.xxhash64("id"), F.lit(3)) == 0, 1).otherwise(0).alias("fold")
    known = rows.where(f"NOT ({BASE_FAILED})").join(marks, "id").select("poor", fold, *FEATURES)
    return learn_rules(staged(known, "labelled-statistics"))


def judge(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``labels`` has ``id_col`` and ``quality`` (0 poor, 1 good; null is ignored). A document
    is dropped if it has fewer than 10 words, if over a fifth of its words lie in repeated
    windows, or if a learned rule rejects it. Repeated rows get equal verdicts.
    """
    rows = staged(text_statistics(docs, id_col, text_col), "text-statistics")
    rules = rules_from_labels(rows, labels, id_col)
    judged = rows.withColumn("base_failed", F.expr(BASE_FAILED))
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    judged = judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), "doc_id", "text")
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the rules keep.

    Documents are written once with their statistics and filtered where they are read, so
    no text is shuffled to meet its verdict.
    """
    whole = docs.select(F.struct("*").alias("document"), "text")
    rows = staged(text_statistics(whole, "document", "text"), "documents-with-statistics")
    rules = rules_from_labels(rows.withColumn("id", F.col("id.doc_id")), read_table(spark, data_dir, "labels"), "doc_id")
    return rows.where(f"NOT ({BASE_FAILED})").where(verdict(rules)).select("id.*")
