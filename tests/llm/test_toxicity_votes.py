"""Toxicity rules, label model and classifier. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from cuenca.llm import jobs, toxicity_votes
from cuenca.llm.toxicity_votes import LabelModel, Rules, fit_label_model, learn_rules, toxicity_of, train_toxicity


def test_rules():
    rules = Rules(["blorgs", "snee*"], 2)
    first = len(toxicity_votes.INSULTS) + len(toxicity_votes.PHRASES)
    assert rules.features("What an IDIOT!") == [0, 2, 3]  # the word is an insult in three languages
    assert rules.features("Oh shut up, f**k") == [first - 1, first]
    assert len(rules.features("Blorgs")) == len(rules.features("sneezing")) == 2
    assert rules.features("blorg snee idiotic") == rules.features(None) == rules.features("") == []
    assert rules.features("x " * 800_000 + "sneer") == rules.features("sneer")


def test_posterior_is_the_share_of_the_joint_chance():
    rng = np.random.default_rng(1)
    model = LabelModel(0.3, np.array([-1, 0, 0, 2]), rng.uniform(0.05, 0.95, (2, 2, 4)))
    total = 0.0
    for votes in itertools.product((0, 1), repeat=4):
        joint = [0.7, 0.3]
        for label in (0, 1):
            for rule, fired in enumerate(votes):
                chance = model.fires[label, votes[model.parent[rule]] if model.parent[rule] >= 0 else 0, rule]
                joint[label] *= chance if fired else 1 - chance
        assert np.isclose(model.posterior(np.array([votes]), np.array([-1]))[0], joint[1] / sum(joint))
        total += sum(joint)
    assert np.isclose(total, 1)


def test_label_model_finds_accuracies_and_a_repeated_rule():
    rng = np.random.default_rng(2)
    truth = rng.random(6_000) < 0.2
    fires = np.array([[0.02, 0.05, 0.1, 0.04, 0.2], [0.7, 0.6, 0.8, 0.5, 0.9]])
    votes = (rng.random((6_000, 5)) < fires[truth.astype(int)]).astype(np.int8)
    votes = np.column_stack([votes, votes[:, 3]])  # the last rule copies another one
    annotation = np.where(rng.random(6_000) < 0.1, truth, -1)
    model, posterior = fit_label_model(votes, annotation)
    assert model.parent[5] == 3 or model.parent[3] == 5
    assert ((posterior > 0.5) == truth).mean() > 0.97
    weights = np.stack([1 - posterior, posterior])
    assert np.allclose((weights @ votes / weights.sum(1)[:, None])[:, :5], fires, atol=0.05)


def test_terms_match_a_plain_count(spark):
    texts = [("blorgen blorgish hello", 1), ("a blorgy day", 1), ("blorga", 1), ("hello day", 0), (None, 0), ("", 0)] * 20
    rules = learn_rules(spark.createDataFrame(texts, "text string, label int"))
    assert {"blor*", "blorg*"} <= set(rules.terms[: rules.voting]) and "hell*" not in rules.terms


def test_held_out_texts(spark, data_root):
    scored = jobs.score_toxicity(spark, f"{data_root}/sf0.01").join(jobs.read_table(spark, f"{data_root}/sf0.01", "labels"), "doc_id").toPandas()
    held_out = scored[scored["held_out"]]
    assert (held_out["predicted"] == held_out["toxic"]).mean() > 0.95
    assert scored["score"].between(0, 1).all()


def test_odd_tables(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("some plain words in a row".split(), k=9)) + (" zork" if i % 4 == 0 else ""), 5) for i in range(200)]
    rows += [(None, "zork", 5), (201, None, 5), (202, "", 5), (0, "repeated id", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(5, None), (None, 1), (7, 9)], "doc_id bigint, label int")
    for marked, expected in ((labels, [True, False, False]), (labels.limit(0), None), (labels.where("label = 0"), [False] * 3)):
        model = train_toxicity(docs, marked)
        found = [r[0] for r in spark.createDataFrame([("a zork",), (None,), ("w " * 50_000,)], "text string").select(toxicity_of(F.col("text"), model)).collect()]
        assert all(0 <= score <= 1 for score in found)
        assert expected is None or [score > 0.5 for score in found] == expected
    assert train_toxicity(docs.limit(0), labels).score("anything") < 0.5
