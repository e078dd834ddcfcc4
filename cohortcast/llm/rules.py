"""Quality rules learned as a decision list: ordered conjunctions of thresholds on text statistics.

Sequential covering: a rule grows on part of the labelled texts by the
threshold that best separates poor texts, is pruned on the rest, and the texts
it covers are set aside for the next rule.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.labels import labelled_sample
from cohortcast.llm.statistics import COUNTS, text_statistics

#: Ratios that rules may test, as (count, count it is divided by).
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "echo_share": ("n_same_as_last", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "capital_share": ("n_upper", "word_chars"),
    "mark_share": ("n_marks", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}
Test = tuple[str, str, float]


@dataclass(frozen=True)
class Rule:
    tests: tuple[Test, ...]

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([x[k] > t if op == ">" else x[k] <= t for k, op, t in self.tests])

    def condition(self, ratios: dict[str, Column]) -> Column:
        out = F.lit(True)
        for k, op, t in self.tests:
            out &= ratios[k] > t if op == ">" else ratios[k] <= t
        return out


def ratios(stats: str) -> dict[str, Column]:
    return {k: F.col(f"{stats}.{a}") / F.greatest(F.col(f"{stats}.{b}"), F.lit(1)) for k, (a, b) in RATIOS.items()}


def _precision(hit: np.ndarray, poor: np.ndarray) -> float:
    return ((hit & poor).sum() + 0.5) / (hit.sum() + 1)


def _grown(x: dict[str, np.ndarray], poor: np.ndarray, most_tests: int) -> list[Test]:
    tests: list[Test] = []
    inside = np.ones(len(poor), bool)
    while len(tests) < most_tests and (inside & ~poor).any():
        best, now = (0.0, None), np.log(_precision(inside, poor))
        for k, v in x.items():
            for t in np.unique(np.quantile(v[inside], np.linspace(0.02, 0.98, 49))):
                for op in "><":
                    hit = inside & (v > t if op == ">" else v <= t)
                    gain = (hit & poor).sum() * (np.log(_precision(hit, poor)) - now)
                    if gain > best[0] + 1e-9:
                        best = (gain, (k, op, round(float(t), 6)))
        if best[1] is None:
            break
        tests.append(best[1])
        inside = Rule(tuple(tests)).covers(x)
    return tests


def learn_rules(x: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.9, least: int = 5, most_rules: int = 20, most_tests: int = 4) -> list[Rule]:
    """Rules for poor texts. A rule is kept if it covers `least` rows with `precision` on rows it did not grow on."""
    rules, left = [], np.ones(len(poor), bool)
    held_out = np.arange(len(poor)) % 3 == 0
    while len(rules) < most_rules and (left & poor).sum() >= least:
        grow, check = left & ~held_out, left & held_out
        tests = _grown({k: v[grow] for k, v in x.items()}, poor[grow], most_tests)
        seen = {k: v[check] for k, v in x.items()}
        while len(tests) > 1 and _precision(Rule(tuple(tests[:-1])).covers(seen), poor[check]) >= _precision(Rule(tuple(tests)).covers(seen), poor[check]):
            tests.pop()
        if not tests:
            break
        rule = Rule(tuple(tests))
        hit = rule.covers(x) & left
        if hit.sum() < least or _precision(hit, poor) < precision or (hit & check).any() and _precision(hit & check, poor) < precision - 0.15:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def first_rule(rules: list[Rule], stats: str) -> Column:
    """Number (from 1) of the first rule that a text meets, or 0, as one conditional expression."""
    values = ratios(stats)
    out = F.when(F.lit(False), 0)
    for i, rule in enumerate(rules, 1):
        out = out.when(rule.condition(values), i)
    return out.otherwise(0)


def apply_quality_rules(
    documents: DataFrame, labels: DataFrame, label_col: str = "quality", per_label: int = 4000, id_col: str = "doc_id", text_col: str = "text", into: str = "rules"
) -> DataFrame:
    """Documents plus a struct column `into`: text statistics, base_failed, kept, rule.

    Texts of fewer than 10 words, or with over a fifth of their words in 5-word
    windows that recur in the text, fail the base rules. Others are dropped by
    the first learned rule they meet. Rules are learned from at most
    `per_label` documents labelled 0 (poor) and as many labelled 1; without
    labels of both kinds only the base rules hold. Null texts count as empty.
    """
    sample = labelled_sample(documents, labels, label_col, per_label, id_col, text_col)
    rows = sample.select("id", "label", text_statistics("text").alias("s")).select("id", "label", *(v.alias(k) for k, v in ratios("s").items()))
    rows = rows.toPandas().sort_values("id", kind="stable")
    x = {k: rows[k].to_numpy(np.float64) for k in RATIOS}
    rules = learn_rules(x, rows["label"].to_numpy() == 0) if rows["label"].nunique() > 1 else []

    with_stats = documents.withColumn(into, text_statistics(text_col))
    failed = (F.col(f"{into}.n_words") < 10) | (100 * F.col(f"{into}.n_repeat_words") > 20 * F.col(f"{into}.n_words"))
    rule = first_rule(rules, into)
    fields = [F.col(f"{into}.{c}").alias(c) for c in COUNTS]
    return with_stats.withColumn(into, F.struct(*fields, failed.alias("base_failed"), (~failed & (rule == 0)).alias("kept"), rule.alias("rule")))
