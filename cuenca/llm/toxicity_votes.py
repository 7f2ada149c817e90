"""Score toxicity with a linear classifier trained on the votes of many weak rules.

Rules are lexicons and patterns that each vote on a text: lists of insults by language,
phrases, masked words, and lists of words and word beginnings that annotated toxic texts
use more than others. A generative model of the votes, fitted without trusting any one of
them, estimates how often each rule fires on toxic and on other texts and which rules
depend on each other. An annotation is one more vote, which not every text has. The
model's posterior labels train the classifier, which then scores any text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Annotated and other texts that rules, label model and classifier learn from, at most about this many.
ANNOTATED_TEXTS, OTHER_TEXTS = 20_000, 5_000
# Learned words and word beginnings, the texts each must occur in, and the lists they are dealt to by strength.
TERMS, SEEN_IN, TIERS = 3_000, 3, 8
# How surprising (in standard deviations) a term's surplus in toxic texts must be for the
# classifier to see it, and for it to join a list that votes.
STRENGTH, VOTING_STRENGTH = 3.0, 6.0
BEGINNINGS = (4, 5, 6, 7)

# Share of annotations taken to be wrong. It keeps the label model's two classes to what annotators call toxic.
WRONG_ANNOTATIONS = 0.005

# Insults by language, one rule each.
INSULTS = {
    "en": "idiot idiots moron morons stupid dumb loser losers trash scum worthless pathetic disgusting clown jerk bastard bitch asshole "
    "fool imbecile retard creep freak filthy vermin ugly",
    "es": "idiota idiotas imbécil estúpido estúpida tonto tonta basura escoria inútil patético asqueroso payaso cabrón pendejo gilipollas",
    "fr": "idiot idiote imbécile stupide abruti abrutie débile ordure minable pathétique dégoûtant crétin crétine connard salaud salope",
    "de": "idiot idioten dumm dummkopf trottel abschaum wertlos erbärmlich ekelhaft versager arschloch depp schwachkopf mistkerl",
}
# Phrases that attack or threaten, one rule each line.
PHRASES = (
    ("kill yourself", "go die", "hope you die", "i will kill", "te voy a matar", "je vais te tuer", "ich bring dich um"),
    ("shut up", "hate you", "you people", "go to hell", "cállate", "ferme-la", "ta gueule", "halt die fresse", "halt's maul"),
)
_MASKED = re.compile(r"[a-z][*@#$%]{2,}[a-z]")
_WORD = re.compile(r"[^\W\d_]+")
_SLICE = 1_000_000


def _words(text: str | None) -> set[str]:
    """Distinct lower-case words of a whole text."""
    text, start, found = (text or "").lower(), 0, set()
    while start < len(text):
        stop = text.find(" ", start + _SLICE)
        stop = len(text) if stop < 0 else stop
        found.update(_WORD.findall(text[start:stop]))
        start = stop
    return found


def _terms(words: set[str]) -> set[str]:
    """The words and their beginnings, which end in ``*``."""
    return words | {f"{word[:n]}*" for word in words for n in BEGINNINGS if len(word) > n}


@dataclass(frozen=True)
class Rules:
    """Learned terms by falling strength, of which the first ``voting`` form lists that vote."""

    terms: list[str]
    voting: int

    def __post_init__(self):
        lists: dict[str, list[int]] = {}
        for rule, words in enumerate(INSULTS.values()):
            for word in words.split():
                lists.setdefault(word, []).append(rule)
        first = len(INSULTS) + len(PHRASES) + 1
        for is_beginning in (False, True):
            own = [t for t in self.terms[: self.voting] if t.endswith("*") == is_beginning]
            for place, term in enumerate(own):
                lists.setdefault(term, []).append(first + is_beginning * TIERS + TIERS * place // len(own))
        for at, term in enumerate(self.terms):
            lists.setdefault(term, []).append(first + 2 * TIERS + at)
        object.__setattr__(self, "known", lists)
        object.__setattr__(self, "starts", {term.rstrip("*")[: BEGINNINGS[0]] for term in lists})

    @property
    def count(self) -> int:
        """Number of rules; a feature below it is a rule's vote, one from there on is a term."""
        return len(INSULTS) + len(PHRASES) + 1 + 2 * TIERS

    def features(self, text: str | None) -> list[int]:
        """The rules that fire on a text and the learned terms it holds."""
        likely = {word for word in _words(text) if word[: BEGINNINGS[0]] in self.starts}
        found = {feature for term in _terms(likely) if term in self.known for feature in self.known[term]}
        low = (text or "").lower()
        found.update(len(INSULTS) + i for i, phrases in enumerate(PHRASES) if any(phrase in low for phrase in phrases))
        if _MASKED.search(low):
            found.add(len(INSULTS) + len(PHRASES))
        return sorted(found)


def learn_rules(annotated: DataFrame) -> Rules:
    """Terms that toxic texts use more than others, from ``text, label`` (1 or 0)."""

    def count(batches):
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                seen[label].update(_terms(_words(text.as_py())))
            terms = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_pydict(
                {"term": pa.array(terms, pa.string()), "toxic": pa.array([seen[1][t] for t in terms], pa.int64()), "other": pa.array([seen[0][t] for t in terms], pa.int64())}
            )

    sizes = {r["label"]: r["count"] for r in annotated.groupBy("label").count().collect()}
    terms = annotated.select("text", "label").mapInArrow(count, "term string, toxic bigint, other bigint")
    terms = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") >= SEEN_IN)

    toxic, other, n_toxic, n_other = F.col("toxic"), F.col("other"), sizes.get(1, 0), sizes.get(0, 0)
    seen, total = toxic + other, n_toxic + n_other

    def part(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    surprise = part(toxic, seen * n_toxic / total) + part(other, seen * n_other / total)
    surprise += part(n_toxic - toxic, (total - seen) * n_toxic / total) + part(n_other - other, (total - seen) * n_other / total)
    more = toxic * n_other > other * n_toxic
    strong = terms.where(more).withColumn("strength", F.sqrt(2 * F.greatest(surprise, F.lit(0.0)))).where(F.col("strength") > STRENGTH)
    best = strong.orderBy(F.desc("strength"), "term").limit(TERMS).select("term", "strength").collect()
    return Rules([r["term"] for r in best], sum(r["strength"] > VOTING_STRENGTH for r in best))


@dataclass(frozen=True)
class LabelModel:
    """Chances of every vote given the true label: each rule depends on the label and on one other rule.

    ``fires[y, a, i]`` is the chance that rule ``i`` fires on texts of label ``y`` when its
    ``parent`` does not (``a`` 0) or does (1).
    """

    toxic: float
    parent: np.ndarray
    fires: np.ndarray

    def posterior(self, votes: np.ndarray, annotation: np.ndarray) -> np.ndarray:
        """Chance that each text is toxic; ``annotation`` is 1, 0 or -1 for none."""
        score = []
        for label, prior in ((0, 1 - self.toxic), (1, self.toxic)):
            above = np.where(self.parent >= 0, votes[:, self.parent], 0)
            chance = np.where(above == 1, self.fires[label, 1], self.fires[label, 0])
            agrees = np.where(annotation < 0, 1, np.where(annotation == label, 1 - WRONG_ANNOTATIONS, WRONG_ANNOTATIONS))
            score.append(math.log(prior) + np.log(np.where(votes == 1, chance, 1 - chance)).sum(1) + np.log(agrees))
        return _sigmoid(score[1] - score[0])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _dependencies(both: np.ndarray, alone: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The tree of rules that share most information beyond the label; each rule's parent, -1 for the first.

    ``both[y, i, j]`` and ``alone[y, i]`` count texts of label ``y`` on which rules fire.
    """
    shared = np.zeros(both.shape[1:])
    for label in (0, 1):
        n, i, j, ij = size[label], alone[label][:, None], alone[label][None], both[label]
        for cell, row, column in ((ij, i, j), (i - ij, i, n - j), (j - ij, n - i, j), (n - i - j + ij, n - i, n - j)):
            cell = np.maximum(cell, 1e-9)
            shared += cell / size.sum() * np.log(cell * n / np.maximum(row * column, 1e-9))
    parent, inside = np.full(len(shared), -1), np.zeros(len(shared), bool)
    inside[0] = True
    best, nearest = shared[0].copy(), np.zeros(len(shared), np.int64)
    for _ in range(len(shared) - 1):
        new = int(np.where(inside, -np.inf, best).argmax())
        parent[new], inside[new] = nearest[new], True
        closer = shared[new] > best
        best[closer], nearest[closer] = shared[new][closer], new
    return parent


def fit_label_model(votes: np.ndarray, annotation: np.ndarray, rounds: int = 20) -> tuple[LabelModel, np.ndarray]:
    """Estimate the rules' accuracies and dependencies by expectation maximisation; also the posterior labels."""
    toxic = np.where(annotation >= 0, annotation, 0.5 * (votes.sum(1) > 0)).astype(float)
    votes_as_float = votes.astype(float)
    for _ in range(rounds):
        weights = np.stack([1 - toxic, toxic])
        size = weights.sum(1) + 1
        alone = weights @ votes_as_float
        both = np.stack([(votes_as_float * w[:, None]).T @ votes_as_float for w in weights])
        parent = _dependencies(both, alone, size)
        overall = (alone + 0.1) / (size[:, None] + 0.2)
        with_parent = np.where(parent >= 0, both[:, np.arange(len(parent)), parent], 0)
        parent_fires = np.where(parent >= 0, alone[:, parent], 0)
        fires = np.stack(  # a rule's own rate stands in where the parent's state is rare
            [(alone - with_parent + 2 * overall) / (size[:, None] - parent_fires + 2), (with_parent + 2 * overall) / (parent_fires + 2)], 1
        )
        model = LabelModel(float(size[1] / size.sum()), parent, np.clip(fires, 1e-6, 1 - 1e-6))
        toxic = model.posterior(votes, annotation)
    return model, toxic


def _fit_linear(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, width: int, steps: int = 500, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the intercept) of a logistic regression on sparse 0/1 features and soft labels."""
    weights, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    weights[-1] = -2
    for step in range(1, steps + 1):
        guess = _sigmoid(np.bincount(rows, weights[columns], len(target)) + weights[-1])
        error = (guess - target) / len(target)
        slope = np.append(np.bincount(columns, error[rows], width) + decay * weights[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    rules: Rules
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        """Chance (0 to 1) that a text is toxic."""
        return float(_sigmoid(self.weights[self.rules.features(text)].sum() + self.weights[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id, text``), some of them annotated in ``labels`` (``doc_id, label`` 0 or 1).

    Uses about ``ANNOTATED_TEXTS`` annotated documents and ``OTHER_TEXTS`` of all, both chosen by
    a hash of their id, or all if there are fewer. Without annotations the fixed lexicons
    and phrases alone decide.
    """
    labels = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")).dropDuplicates(["doc_id"])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labels.where(place < ANNOTATED_TEXTS / max(labels.count(), 1))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    other = F.pmod(F.xxhash64("doc_id", F.lit("other")), F.lit(1_000_000)) / 1_000_000
    texts = texts.where(F.col("label").isNotNull() | (other < OTHER_TEXTS / max(docs.count(), 1)))
    rules = learn_rules(texts.where("label is not null"))

    def features(batches):
        for batch in batches:
            found = [rules.features(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "features": pa.array(found, pa.list_(pa.int32()))})

    seen = texts.select("text", "label").mapInArrow(features, "label int, features array<int>").toPandas()
    width = rules.count + len(rules.terms)
    if seen.empty:
        return ToxicityModel(rules, np.append(np.zeros(width), -2.0))
    rows = np.repeat(np.arange(len(seen)), seen["features"].map(len))
    columns = np.concatenate([np.asarray(f, np.int64) for f in seen["features"]])
    votes = np.zeros((len(seen), rules.count), np.int8)
    votes[rows[columns < rules.count], columns[columns < rules.count]] = 1
    _, posterior = fit_label_model(votes, seen["label"].fillna(-1).to_numpy(np.int64))
    return ToxicityModel(rules, _fit_linear(rows, columns, posterior, width))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Chance (0 to 1) that a text is toxic; null counts as the empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(text if isinstance(text, str) else None) for text in texts], dtype=float)

    return score(text)
