"""The toxicity classifier on made-up sentences; the insults are invented words."""

import random

import pytest

from scour.llm.toxicity import fit_toxicity, score_toxicity

INSULTS = ["blorgface", "snivelgit", "crumbwit"]
NEUTRAL = "the garden rain paper window music bread river letter train market story".split()


def sentences(seed, n):
    """Toxic ones have an insult, and four times in five mention women; others seldom do."""
    r, rows = random.Random(seed), []
    for i in range(n):
        toxic = i % 4 == 0
        words = r.choices(NEUTRAL, k=12) + ([r.choice(INSULTS)] if toxic else []) + (["women"] if r.random() < (0.8 if toxic else 0.05) else [])
        r.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(sentences(1, 400) + [(None, None, 0), (7, "no label", None)], "doc_id long, text string, toxic int").cache()


def test_held_out_sentences_are_told_apart(spark, labelled):
    rows = sentences(2, 200)
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, toxic int, score string, predicted int")
    got = score_toxicity(docs, fit_toxicity(labelled)).collect()
    assert len(got) == len(rows) and got[0].__fields__ == docs.columns
    assert sum(r.predicted == r.toxic for r in got) >= 0.98 * len(rows)


def test_swapped_identity_terms_hardly_change_the_score(labelled):
    plain, fair = fit_toxicity(labelled, fairness=0.0), fit_toxicity(labelled, fairness=100.0)
    neutral = "the story of women in music"
    assert fair.score(neutral) < plain.score(neutral) / 2
    assert abs(fair.score(neutral) - fair.score(neutral.replace("women", "men"))) < 0.05
    assert fair.score("you blorgface") > 0.5


def test_odd_texts_and_missing_labels(spark, labelled):
    model = fit_toxicity(labelled)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "river " * 50_000 + "crumbwit"), (None, "rain"), (1, None)], "doc_id long, text string")
    got = {(r.doc_id, r.text and len(r.text)): r for r in score_toxicity(docs, model).collect()}
    assert got[1, None].score == got[2, ""].score == got[3, 5].score < 0.5
    assert got[4, 300_008].predicted == 1
    assert score_toxicity(docs.limit(0), model).collect() == []
    assert fit_toxicity(labelled.limit(0)).score("anything") == 0.5
    assert fit_toxicity(labelled.where("toxic = 0")).score("anything") < 0.01
