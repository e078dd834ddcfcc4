"""Scores texts for toxicity with a weighted finite-state grammar over clauses.

A cascade of small transducers reads each text. The first maps words to classes
(insult, threat, target, negation, report); the next ones rewrite class strings:
an insult after a negation is weakened, one inside quotation marks or after a
verb of saying is reported, one beside a person it is said of is targeted. What
counts is the number of clauses in which each pattern matches; their weights, the
insults, and the threats (words that mark toxic texts only beside a person) are
learned from labelled texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.labels import descend, labelled_sample, sigmoid
from cohortcast.llm.tables import stored

#: Closed word classes in English, German, French and Spanish.
TARGETS = "you you're your he she they him her them du dich dir ihr euch er sie tu toi vous il elle ils elles te tú él ella ellos usted ustedes".split()
NEGATIONS = "not no never isn't aren't wasn't don't nicht nie kein keine ne pas jamais nunca jamás".split()
REPORTS = "said says wrote writes called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()
THREATS = "kill hurt destroy shoot stab töten schlagen tuer frapper matar golpear".split()
#: Patterns in order of the transducers, and what their clauses weigh before anything is learned.
PATTERNS = {"insult": 2.5, "targeted": 3.0, "negated": 0.8, "reported": 0.8, "threat": 4.0}
STEMS = (4, 5)
_EDGE = "\"'“”„«»()[]{}*_.,;:!?…"


@dataclass(frozen=True)
class Lexicon:
    """Insults: whole words, and stems that stand for every longer word. Threats: words that are toxic beside a person."""

    words: frozenset[str]
    stems: frozenset[str]
    threats: frozenset[str] = frozenset()

    def insults(self, word: str) -> bool:
        return word in self.words or any(len(word) > n and word[:n] in self.stems for n in STEMS)


class Classes(dict):
    """First transducer: a word as written -> its class between the clause ends and quotation marks it carries.

    I insult, K threat, T target, N negation, R report, w other; / clause end, q quotation mark.
    """

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.closed = {w: c for c, ws in zip("KTNR", ((*THREATS, *lexicon.threats), TARGETS, NEGATIONS, REPORTS)) for w in ws}

    def __missing__(self, token: str) -> str:
        word = token.strip(_EDGE).lower()
        kind = "I" if self.lexicon.insults(word) else self.closed.get(word, "w")
        before, after = token[: len(token) - len(token.lstrip(_EDGE))], token[len(token.rstrip(_EDGE)) :]
        quote = "q" * any(c in "\"“”„«»" for c in before), "q" * any(c in "\"“”„«»" for c in after)
        found = quote[0] + kind + quote[1] + "/" * any(c in ".!?" for c in after)
        if len(self) > 150_000:
            self.clear()
        self[token] = found
        return found


#: The other transducers, in order: they rewrite insults (I) by their surroundings within a clause.
_QUOTED = re.compile(r"q[^q/]*q")
_REWRITES = (
    (re.compile(r"(R[^I/]{0,3})I"), r"\1r"),
    (re.compile(r"(N[^I/]{0,2})I"), r"\1n"),
    (re.compile(r"(T[^I/]{0,3})I"), r"\1D"),
    (re.compile(r"I([^IT/]{0,2}T)"), r"D\1"),
)
_THREAT = re.compile(r"K[^/]{0,3}T|T[^/]{0,3}K")


def clause_counts(text: str, classes: Classes) -> tuple[int, ...]:
    """Number of clauses of a text that match each of PATTERNS."""
    tape = "".join(map(classes.__getitem__, text.split()))
    if "I" not in tape and "K" not in tape:
        return (0,) * len(PATTERNS)
    tape = _QUOTED.sub(lambda m: m[0].replace("I", "r").replace("K", "w"), tape)
    for pattern, to in _REWRITES:
        tape = pattern.sub(to, tape)
    clauses = [c for c in tape.split("/") if c.strip("w")]
    return (*(sum(s in c for c in clauses) for s in "IDnr"), sum(bool(_THREAT.search(c)) for c in clauses))


def learn_lexicon(sample: DataFrame, least_evidence: float = 14.0, precision: float = 0.9) -> Lexicon:
    """Words and stems that mark toxic texts, from (text, label) rows; a bounded sample has a bounded number.

    A word counts once for each word that it follows, so that copies of a toxic
    text don't make its other words look toxic. Evidence is the log-likelihood
    ratio against the share of toxic texts among all such pairs. A stem counts
    only if most of its words mark toxic texts too, not one frequent word alone.

    A threat has that evidence only where a person is named within three words.
    """
    words = F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{N}'’-]+", " "), " ")
    targets = F.array(*map(F.lit, TARGETS))

    def context(word: Column, at: Column) -> Column:
        around = F.slice("words", F.greatest(at - 2, F.lit(1)), F.least(at, F.lit(3)) + 4)
        return F.struct(word.alias("word"), F.xxhash64(F.get("words", at - 1)).alias("last"), F.arrays_overlap(around, targets).alias("beside"))

    every = sample.select(words.alias("words"), "label").select(F.explode(F.transform("words", context)).alias("of"), "label")
    rows = every.select("of.*", "label").where(F.length("word") > 2).groupBy("word", "last", "beside").agg(F.min("label").alias("label"))
    rows = stored(rows, "labelled_words")
    beside = rows.where(F.col("beside") & ~F.col("word").isin(TARGETS))
    rows = rows.groupBy("word", "last").agg(F.min("label").alias("label"))
    counts = rows.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    marks = F.avg((F.col("toxic") >= precision * F.col("n")).cast("int")).alias("marks")
    stems = [
        counts.where(F.length("word") > n).groupBy(F.substring("word", 1, n).alias("word")).agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"), marks, F.lit(n).alias("stem"))
        for n in STEMS
    ]
    every = counts.withColumns({"marks": F.lit(1.0), "stem": F.lit(0)}).unionByName(stems[0]).unionByName(stems[1])
    total = rows.agg(F.avg("label")).first()[0]
    if not total or total >= 1:
        return Lexicon(frozenset(), frozenset())
    share = F.col("toxic") / F.col("n")
    clean = F.when(share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - total))).otherwise(0.0)
    marked = (share >= precision) & (F.col("toxic") * F.log(share / total) + clean >= least_evidence)
    found = every.where((F.col("marks") > 0.5) & marked).select("word", "stem").collect()
    insults = Lexicon(frozenset(r["word"] for r in found if not r["stem"]), frozenset(r["word"] for r in found if r["stem"]))
    threats = beside.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).where(marked).select("word").collect()
    return Lexicon(insults.words, insults.stems, frozenset(r["word"] for r in threats if not insults.insults(r["word"])))


def strength(counts: np.ndarray) -> np.ndarray:
    """What clause counts weigh: the second clause adds less than the first, but each adds something."""
    return np.log2(1 + np.asarray(counts, np.float64))


def fit_weights(counts: np.ndarray, toxic: np.ndarray, trust: float = 0.002) -> np.ndarray:
    """Weights of PATTERNS and a constant, by logistic regression drawn towards the stated weights."""
    prior = np.r_[list(PATTERNS.values()), -3.0]
    if len(np.unique(toxic)) < 2:
        return prior
    x = np.c_[strength(counts), np.ones(len(counts))]
    each = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    return descend(lambda w: x.T @ (each * (sigmoid(x @ w) - toxic)) + trust * (w - prior), prior)


def score_toxicity(
    documents: DataFrame, labels: DataFrame, label_col: str = "toxic", train: Column | None = None, per_label: int = 4000, id_col: str = "doc_id", text_col: str = "text", into: str = "toxicity"
) -> DataFrame:
    """Documents plus a double column `into`, 0 to 1: how likely a text is toxic.

    The grammar is learned from at most `per_label` documents labelled 1 and as
    many labelled 0, among labels that meet `train` (over `_id` and `label`).
    Without labels no insults are known. Null and empty texts score as texts
    without a match.
    """
    sample = stored(labelled_sample(documents, labels, label_col, per_label, id_col, text_col, train).dropna(), "labelled")
    lexicon = learn_lexicon(sample)

    @F.arrow_udf("array<int>")
    def matched(column: pa.Array) -> pa.Array:
        classes = Classes(lexicon)
        return pa.array([clause_counts(t or "", classes) for t in column.to_pylist()], pa.list_(pa.int32()))

    rows = sample.select("id", "label", matched("text").alias("counts")).toPandas().sort_values("id", kind="stable")
    counts = np.array(rows["counts"].tolist(), np.float64).reshape(-1, len(PATTERNS))
    weights = fit_weights(counts, rows["label"].to_numpy() == 1)
    held: dict[str, Classes] = {}  # filled in each Python worker, not here

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        classes = held.setdefault("classes", Classes(lexicon))
        parts = []
        for at in range(0, len(column), 1000):
            found = [clause_counts(t or "", classes) for t in column.slice(at, 1000).to_pylist()]
            parts.append(sigmoid(strength(found) @ weights[:-1] + weights[-1]))
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return documents.withColumn(into, score(text_col))
