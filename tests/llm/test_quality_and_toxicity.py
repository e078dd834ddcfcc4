import random

import numpy as np
from pyspark.sql import functions as F

from cohortcast.llm.grades import fit_ordinal, grade_documents
from cohortcast.llm.rules import apply_quality_rules
from cohortcast.llm.toxicity import Classes, Lexicon, clause_counts, score_toxicity

WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in ("an", "el", "or") for c in ("a", "in", "ust", "e")]


def texts(seed, n=400):
    """Made-up texts; every fifth is poor (echoes or symbols), every seventh of the others holds two made-up insults."""
    rng, out = random.Random(seed), []
    for i in range(n):
        w = rng.choices(WORDS, k=rng.randrange(20, 60))
        toxic = i % 5 and i % 7 == 0
        if i % 5 == 0:
            w = [x for x in w[:12] for _ in range(4)] if i % 2 else [f"{x}###" for x in w]
        elif toxic:
            for insult in rng.sample(["zorgle", "quabbit", "snerk"], 2):
                w.insert(rng.randrange(1, len(w)), insult)
        out.append((i, " ".join(w) + ".", int(i % 5 > 0), int(bool(toxic))))
    return out


def frames(spark, seed):
    rows = texts(seed)
    docs = spark.createDataFrame([(i, t) for i, t, _, _ in rows] + [(9000, None), (9001, ""), (None, "x")], "doc_id long, text string")
    return docs.repartition(3), spark.createDataFrame([(i, q, x) for i, _, q, x in rows if i % 4], "doc_id long, quality int, toxic int"), rows


def test_held_out_documents(spark):
    docs, labels, rows = frames(spark, 1)
    got = {r.doc_id: r for r in grade_documents(docs, labels).collect()}
    assert len(got) == len(rows) + 3
    held = [r for r in rows if r[0] % 4 == 0]
    assert sum((got[i].grade.expected >= 0.5) != q for i, _, q, _ in held) <= 2
    got = {r.doc_id: r.rules for r in apply_quality_rules(docs, labels).collect()}
    assert sum(got[i].kept != bool(q) for i, _, q, _ in held) <= 3
    assert not got[9000].kept and got[9000].n_words == 0
    got = {r.doc_id: r.toxicity for r in score_toxicity(docs, labels).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) != x for i, _, _, x in held) <= 2


def test_without_labels_and_without_rows(spark):
    docs, labels, _ = frames(spark, 2)
    none = labels.limit(0)
    assert {r.grade.expected for r in grade_documents(docs, none).collect()} == {0.0}
    assert apply_quality_rules(docs, none).where("rules.rule > 0").count() == 0
    assert score_toxicity(docs, none).where("toxicity >= 0.5").count() == 0
    for apply in (grade_documents, apply_quality_rules, score_toxicity):
        assert apply(docs.limit(0), labels).count() == 0


def test_statistics_by_hand(spark):
    text = "a b c d e x a b c d e\n#é $\n#é $\n \n \n"
    df = spark.createDataFrame([(1, text, 5)], "doc_id long, text string, n_words int")
    r = apply_quality_rules(df, spark.createDataFrame([], "doc_id long, quality int")).select("rules.*").first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (15, 17, 4, 1, 10)
    assert r.base_failed and not r.kept


def test_clauses():
    classes = Classes(Lexicon(frozenset({"zorgle"}), frozenset({"quab"})))
    count = lambda t: clause_counts(t, classes)
    assert count("A fine day.") == (0, 0, 0, 0, 0)
    assert count("What a zorgle. Such quabbits!") == (2, 0, 0, 0, 0)
    assert count("You are a zorgle.") == (0, 1, 0, 0, 0)
    assert count("That is not a zorgle.") == (0, 0, 1, 0, 0)
    assert count('The word "zorgle" is old.') == (0, 0, 0, 1, 0)
    assert count("I will hurt you.") == (0, 0, 0, 0, 1)
    assert count('"I will hurt you" is a line of the play.') == (0, 0, 0, 0, 0)
    long = " ".join(["word"] * 60)
    assert count(f'They put it so: "zorgle {long}" and left.') == (0, 0, 0, 1, 0)


def test_grammar_decides_where_a_word_list_is_wrong(spark):
    """`krellop` is made up: harmless by itself, a threat beside a person; `zorgle` is a made-up insult."""
    rng, rows = random.Random(4), []
    for i in range(600):
        w = rng.choices(WORDS, k=rng.randrange(20, 40))
        at = rng.randrange(2, len(w))
        if i % 6 == 0:
            w[at:at] = ["krellop", "you"]
        elif i % 6 == 1:
            w[at:at] = ["zorgle"]
        elif i % 6 < 4:
            w[at:at] = ["krellop"]
        rows.append((i, " ".join(w) + ".", int(i % 6 < 2)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int")
    new = {1: "Tomorrow I will krellop you.", 2: "Bakers krellop bread at noon.", 3: "I will hurt you.", 4: "What a zorgle.",
           5: "This is not a zorgle.", 6: 'The word "zorgle" is old.', 7: "Anna said zorgle."}
    every = docs.union(spark.createDataFrame([(-i, t) for i, t in new.items()], docs.schema))
    got = {-r.doc_id: r.toxicity >= 0.5 for r in score_toxicity(every, labels).where("doc_id < 0").collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: False, 6: False, 7: False}


def test_columns_with_the_names_used_inside(spark):
    docs, labels, _ = frames(spark, 3)
    odd = docs.selectExpr("*", "'x' AS label", "1 AS id", "2 AS _id", "3 AS s")
    for apply in (grade_documents, apply_quality_rules, score_toxicity):
        out = apply(odd, labels)
        assert out.columns[:-1] == odd.columns
        assert sorted(map(str, out.drop("label", "id", "_id", "s").collect())) == sorted(map(str, apply(docs, labels).collect()))


def test_ordinal_grades():
    """Four made-up grades cut from one noisy direction."""
    rng = np.random.default_rng(0)
    x = rng.standard_normal((3000, 5))
    s = x @ [2.0, -1.0, 0.5, 0, 0] + rng.logistic(size=3000) * 0.5
    model = fit_ordinal(x, np.digitize(s, [-1.5, 0, 2]) + 1)
    assert (np.diff(model.thresholds) > 0).all() and model.grades.tolist() == [1, 2, 3, 4]
    tails = model.tails(x @ model.weights)
    assert np.allclose(tails.mean(0), [(s > t).mean() for t in (-1.5, 0, 2)], atol=0.02)


def test_columns_of_the_jobs(spark, odd_dir):
    from cohortcast.llm import jobs

    assert jobs.quality_rules(spark, odd_dir).columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert jobs.toxicity_scores(spark, odd_dir).columns == ["doc_id", "held_out", "score", "predicted"]
