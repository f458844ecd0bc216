"""A logistic regression classifier for document flaws, using text shape features and discriminative words and stems."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.llm.arrays import from_lists
from cnvlake.llm.corpus import texts
from cnvlake.llm.tasks import map_texts
from cnvlake.llm.text_features import (
    PASSAGE_WORDS,
    count_terms,
    extract_features,
    feature_lexicon_indices,
)
from cnvlake.llm.words import split_words
from cnvlake.session import checkpoint

MAX_EXAMPLES = 20_000
LEXICON_TERMS = 128
# Minimum G statistic for a term's association with a flaw to be significant (p < 0.001).
_CHI_SQUARE_THRESHOLD = 10.83
_RIDGE_PENALTY = 0.5
# Prior log-odds: about one document in ten has a given flaw.
_DEFAULT_LOG_ODDS = -2.2
_NEWTON_STEPS = 50
_MIN_FEATURE_SCALE = 0.05
_WORD_CHARACTER = r"(?U)[^\s\x1c-\x1f]"


@dataclass(frozen=True)
class Classifier:
    """One linear model per flaw. `base_log_odds` holds the log-odds of each flaw in the training set."""

    flaws: tuple[str, ...]
    lexicons: list[np.ndarray]
    intercepts: np.ndarray
    weights: np.ndarray
    base_log_odds: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of every flaw for each row produced by `extract_features` with these `lexicons`."""
        return self.intercepts + features @ self.weights


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    flaws: Mapping[str, str],
    max_examples: int = MAX_EXAMPLES,
) -> Classifier:
    """Fit a classifier on at most `max_examples` labelled documents, sampled by a hash of their id.

    `flaws` maps each flaw's name to a SQL condition on a row of `labels`. Where the condition is null, the
    document is excluded from training for that flaw; conflicting labels are averaged. Texts without words are
    dropped, and duplicate ids are resolved by keeping the text that sorts first. With no training examples,
    every document gets the same low prior probability.
    """
    examples = _sample_training_examples(
        docs, labels, list(flaws.values()), max_examples
    )
    lexicons = _select_discriminative_terms(examples, len(flaws))
    lexicon_indices = feature_lexicon_indices(lexicons)

    def featurize_batch(batch):
        features = list(extract_features(batch["text"], lexicons))
        return {
            "doc_id": batch["doc_id"],
            "targets": batch["targets"],
            "features": features,
        }

    schema = "doc_id bigint, targets array<double>, features array<double>"
    table = map_texts(examples, featurize_batch, schema).toArrow().sort_by("doc_id")
    features = from_lists(table["features"])[0].reshape(-1, len(lexicon_indices))
    targets = from_lists(table["targets"])[0].reshape(-1, len(flaws))

    is_shape = lexicon_indices < 0
    mean = np.zeros(len(lexicon_indices))
    scale = np.ones(len(lexicon_indices))
    if len(features):
        mean[is_shape] = features[:, is_shape].mean(axis=0)
        scale[is_shape] = np.maximum(
            features[:, is_shape].std(axis=0), _MIN_FEATURE_SCALE
        )
    intercepts = np.zeros(len(flaws))
    weights = np.zeros((len(lexicon_indices), len(flaws)))
    for flaw, target in enumerate(targets.T):
        is_labelled = ~np.isnan(target)
        is_used = is_shape | (lexicon_indices == flaw)
        design = (features[np.ix_(is_labelled, is_used)] - mean[is_used]) / scale[
            is_used
        ]
        coefficients = _fit_ridge_logistic(
            np.insert(design, 0, 1, axis=1), target[is_labelled]
        )
        intercepts[flaw], weights[is_used, flaw] = (
            coefficients[0],
            coefficients[1:] / scale[is_used],
        )

    positives = np.nansum(targets, axis=0)
    negatives = np.nansum(1 - targets, axis=0)
    base_log_odds = np.log((positives + np.exp(_DEFAULT_LOG_ODDS)) / (negatives + 1))
    return Classifier(
        tuple(flaws), lexicons, intercepts - mean @ weights, weights, base_log_odds
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, conditions: list[str], max_examples: int
) -> DataFrame:
    targets = F.array(
        *(F.avg(F.expr(condition).cast("double")) for condition in conditions)
    ).alias("targets")
    doc_targets = labels.groupBy(F.expr("bigint(doc_id) AS doc_id")).agg(targets)
    sampled = (
        doc_targets.join(texts(docs), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = (
        texts(docs)
        .join(F.broadcast(sampled), "doc_id")
        .where(F.col("text").rlike(_WORD_CHARACTER))
    )
    return checkpoint(
        labelled.groupBy("doc_id", "targets").agg(F.min("text").alias("text"))
    )


def _select_discriminative_terms(
    examples: DataFrame, num_flaws: int
) -> list[np.ndarray]:
    """For each flaw, select the terms most significantly overrepresented in its positive examples (G-test).

    A term has full weight in an example if it occurs at least once per passage on average, and proportionally
    less otherwise. Without this, a few long examples would make all their rare words look discriminative.
    """
    class_exprs = {f"flawed_{flaw}": f"targets[{flaw}]" for flaw in range(num_flaws)}
    class_exprs |= {
        f"sound_{flaw}": f"1 - targets[{flaw}]" for flaw in range(num_flaws)
    }

    def sum_by_term(batch):
        tokens = split_words(batch["text"])
        counts = count_terms(tokens)
        presence = np.minimum(
            counts.uses * PASSAGE_WORDS / np.diff(tokens.bounds)[counts.text], 1
        )
        weights = {
            name: batch[name].to_numpy()[counts.text] * presence for name in class_exprs
        }
        return {"term": counts.hashes} | {
            name: np.bincount(counts.term, weight) for name, weight in weights.items()
        }

    examples = examples.selectExpr(
        "text",
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in class_exprs.items()),
    )
    sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in class_exprs]
    totals = examples.agg(*sums).first()
    schema = ", ".join(["term bigint", *(f"{name} double" for name in class_exprs)])
    by_term = map_texts(examples, sum_by_term, schema).groupBy("term").agg(*sums)

    def entropy_sql(left, right):
        terms = (
            f"coalesce(({count}) * ln({count}), 0)"
            for count in (f"{left} + {right}", left, right)
        )
        return f"({' - '.join(terms)})"

    def g_statistic_sql(pos_col, neg_col):
        total_pos = f"{totals[pos_col]}D"
        total_neg = f"{totals[neg_col]}D"
        conditional_entropy = f"{entropy_sql(pos_col, neg_col)} + {entropy_sql(f'{total_pos} - {pos_col}', f'{total_neg} - {neg_col}')}"
        statistic = f"round(2 * ({entropy_sql(total_pos, total_neg)} - ({conditional_entropy})), 6)"
        return f"if({pos_col} * {total_neg} > {neg_col} * {total_pos}, {statistic}, 0)"

    statistics = ", ".join(
        g_statistic_sql(f"flawed_{flaw}", f"sound_{flaw}") for flaw in range(num_flaws)
    )
    scored = by_term.selectExpr("term", f"posexplode(array({statistics})) AS (flaw, g)")
    significant = checkpoint(scored.where(f"g >= {_CHI_SQUARE_THRESHOLD}"))
    top_terms = (
        significant.where(f"flaw = {flaw}")
        .orderBy(F.desc("g"), "term")
        .take(LEXICON_TERMS)
        for flaw in range(num_flaws)
    )
    return [np.array([row.term for row in rows], np.int64) for rows in top_terms]


def _fit_ridge_logistic(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit by Newton's method with step halving. The L2 penalty keeps the weights finite on separable data."""
    prior = np.zeros(design.shape[1])
    prior[0] = _DEFAULT_LOG_ODDS

    def loss(weights):
        log_odds = design @ weights
        return np.sum(
            np.logaddexp(0, log_odds) - target * log_odds
        ) + _RIDGE_PENALTY / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_NEWTON_STEPS):
        probability = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probability - target) + _RIDGE_PENALTY * (
            weights - prior
        )
        hessian = (
            design.T * probability * (1 - probability)
        ) @ design + _RIDGE_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights
