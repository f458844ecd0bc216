"""Score document quality from text and source site, using hierarchical empirical Bayes.

For each flaw, a host's rate is drawn from a beta distribution centred on the corpus rate, a path's rate
from one centred on its host's rate, and each document's outcome from its path's rate. The classifier's
probabilities serve as soft labels for the unobserved outcomes. The concentration of both beta distributions
is estimated from the corpus, so a site with few documents is shrunk toward its parent's rate, and sites
have no effect if their rates do not differ.
"""

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.sql import exprs
from cnvlake.llm.classifier import Classifier
from cnvlake.llm.corpus import KEY_TYPE, row_key, texts, wrap_rows
from cnvlake.llm.tasks import map_texts
from cnvlake.llm.text_features import extract_features
from cnvlake.operators.lookup import Lookup
from cnvlake.session import checkpoint

# Bounds on a prior's weight, expressed as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6
_MIN_RATE = 1e-4
_SITE_KEY = ["host", "path"]


def url_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without `www.`, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column | str) -> Column:
    """Return the first directory in the URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_documents(
    docs: DataFrame,
    classifier: Classifier,
    host: Column | str,
    path: Column | str,
    max_probability: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `keep` and four probabilities per classifier flaw for every input row.

    `<flaw>_text` is based on the text alone. `<flaw>_host` is the host's posterior rate given its other
    paths, and `<flaw>_path` is the path's posterior rate given its other documents, so no evidence is counted
    twice. `p_<flaw>` updates the path's rate with the text's likelihood ratio. A document is kept
    unless any `p_<flaw>` exceeds `max_probability`.

    A null host or path is treated as a separate site. Null, empty and blank texts are rejected, have null
    probabilities and do not affect site rates. Rows with null ids and duplicate rows are processed normally.
    Long texts are not truncated. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    scored = _classify_documents(docs, classifier, host, path, max_probability)
    return scored.select(
        "key.doc_id",
        *(name for name in scored.columns if name not in ("key", *_SITE_KEY)),
    )


def drop_rejected(
    docs: DataFrame,
    classifier: Classifier,
    host: Column | str,
    path: Column | str,
    max_probability: float = 0.5,
) -> DataFrame:
    """Filter `docs` to the rows that `score_documents` marks as `keep`, preserving all columns."""
    rejected = (
        _classify_documents(docs, classifier, host, path, max_probability)
        .where("NOT keep")
        .select("key", *_SITE_KEY)
    )
    rows = wrap_rows(docs, *_place(host, path))
    return (
        Lookup(rejected.distinct(), ["key", *_SITE_KEY])
        .join(rows, "anti", may_be_skewed=False)
        .select("row.*")
    )


def _place(host: Column | str, path: Column | str) -> list[Column]:
    return [F.xxhash64(host).alias("host"), F.xxhash64(path).alias("path")]


def _classify_documents(
    docs: DataFrame,
    classifier: Classifier,
    host: Column | str,
    path: Column | str,
    max_probability: float,
) -> DataFrame:
    flaws = range(len(classifier.flaws))

    def classify(batch):
        features = extract_features(batch["text"], classifier.lexicons)
        log_odds = zip(classifier.log_odds(features), features.any(axis=1))
        key_columns = {name: batch[name] for name in ("key", *_SITE_KEY)}
        return key_columns | {
            "log_odds": [
                text_log_odds if has_words else None
                for text_log_odds, has_words in log_odds
            ]
        }

    schema = f"key {KEY_TYPE}, host bigint, path bigint, log_odds array<double>"
    text_scores = checkpoint(
        map_texts(texts(docs, row_key(), *_place(host, path)), classify, schema)
    )
    text_scores = text_scores.selectExpr(
        "*", *(f"1 / (1 + exp(-log_odds[{flaw}])) AS text_{flaw}" for flaw in flaws)
    )
    site_priors = Lookup(
        _site_priors(text_scores.where("log_odds IS NOT NULL"), flaws), _SITE_KEY
    )

    probabilities, keep_conditions = [], []
    for flaw, name, base_log_odds in zip(
        flaws, classifier.flaws, classifier.base_log_odds.tolist()
    ):
        text_prob = F.col(f"text_{flaw}")
        host_rate = F.col(f"host_rate_{flaw}")
        weight = F.col(f"weight_{flaw}")
        path_rate = (weight * host_rate + F.col(f"flawed_{flaw}") - text_prob) / (
            weight + F.col("docs") - 1
        )
        prior = F.least(F.greatest(path_rate, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))
        posterior = 1 / (
            1 + F.exp(base_log_odds - F.col("log_odds")[flaw]) * (1 - prior) / prior
        )
        keep_conditions.append(F.coalesce(posterior <= max_probability, F.lit(False)))
        probabilities += [
            posterior.alias(f"p_{name}"),
            text_prob.alias(f"{name}_text"),
            F.when(text_prob.isNotNull(), host_rate).alias(f"{name}_host"),
            path_rate.alias(f"{name}_path"),
        ]
    return site_priors.join(text_scores, "left").select(
        "key", *_SITE_KEY, reduce(and_, keep_conditions).alias("keep"), *probabilities
    )


def _site_priors(text_scores: DataFrame, flaws: range) -> DataFrame:
    """Return each path's `docs` count and, per flaw, its expected `flawed` count, `host_rate` and prior `weight`.

    Only sums are shuffled, and a single row of moments is collected to the driver.
    """
    path_sums = [f"sum(text_{flaw}) AS flawed_{flaw}" for flaw in flaws]
    paths = checkpoint(
        text_scores.groupBy(*_SITE_KEY).agg(
            *exprs("double(count(*)) AS docs", *path_sums)
        )
    )
    host_sums = [f"sum(flawed_{flaw}) AS host_flawed_{flaw}" for flaw in flaws]
    hosts = Lookup(
        paths.groupBy("host").agg(*exprs("sum(docs) AS host_docs", *host_sums)),
        ["host"],
    )
    paths = hosts.join(paths)

    total_docs, *flawed_counts = hosts.table.selectExpr(
        "sum(host_docs)", *(f"sum(host_flawed_{flaw})" for flaw in flaws)
    ).first()
    total_docs = total_docs or 1.0
    corpus_rates = [
        f"double('{(count or 0.0) / total_docs}')" for count in flawed_counts
    ]
    host_exprs = [
        (f"host_flawed_{flaw}", rate) for flaw, rate in zip(flaws, corpus_rates)
    ]
    path_exprs = [
        (f"flawed_{flaw}", f"(host_flawed_{flaw} / host_docs)") for flaw in flaws
    ]
    host_weights = _prior_weights(
        hosts.table, "host_docs", f"{total_docs}D", host_exprs
    )
    path_weights = _prior_weights(paths, "docs", "host_docs", path_exprs)

    columns = []
    for flaw, rate, host_weight, path_weight in zip(
        flaws, corpus_rates, host_weights, path_weights
    ):
        flawed_in_other_paths = f"host_flawed_{flaw} - flawed_{flaw}"
        host_rate = f"({host_weight}D * {rate} + {flawed_in_other_paths}) / ({host_weight}D + host_docs - docs)"
        columns += [
            f"flawed_{flaw}",
            f"{host_rate} AS host_rate_{flaw}",
            f"{path_weight}D AS weight_{flaw}",
        ]
    return paths.selectExpr(*_SITE_KEY, "docs", *columns)


def _prior_weights(
    groups: DataFrame, size: str, parent_size: str, flaw_exprs: list[tuple[str, str]]
) -> list[float]:
    """Estimate each beta prior's weight, as a pseudo-count of documents, by the method of moments.

    Each pair in `flaw_exprs` holds SQL expressions for a group's flawed document count and its parent's rate.
    The overdispersion across groups gives the intraclass correlation, 1 / (weight + 1).
    """
    correlations = []
    for flawed_count, rate in flaw_exprs:
        sampling_variance = f"{rate} * (1 - {rate}) * (1 - {size} / {parent_size})"
        excess_variance = f"sum(pow({flawed_count} - {size} * {rate}, 2) / {size} - {sampling_variance})"
        correlations.append(
            f"coalesce(try_divide({excess_variance}, sum({sampling_variance} * ({size} - 1))), 0)"
        )
    bounds = 1 / (_STRONGEST_PRIOR + 1), 1 / (_WEAKEST_PRIOR + 1)
    return (1 / np.clip(groups.selectExpr(*correlations).first(), *bounds) - 1).tolist()
