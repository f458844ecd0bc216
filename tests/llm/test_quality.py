"""Test the quality classifier on held-out labels and the hierarchical priors on synthetic sites."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cnvlake.llm import queries
from cnvlake.llm.classifier import fit_classifier
from cnvlake.llm.quality import drop_rejected, score_documents, url_host, url_section
from cnvlake.llm.text_features import (
    STEM_LENGTHS,
    count_terms,
    extract_features,
    feature_lexicon_indices,
)
from cnvlake.llm.words import hash_strings, split_words
from tests.builders import row_multiset, make_df
from tests.llm.corpora import EDGE_CASE_DOCS, make_corpus, make_doc, make_prose, words

JUNK = {"junk": "quality = 0"}
LABELS_SCHEMA = "doc_id long, quality int"


def make_page(doc_id, is_junk, url="https://training.test/"):
    """Build a document row of synthetic prose, deliberately corrupted if `is_junk` is set."""
    return make_doc(
        doc_id, make_prose(doc_id, 60).replace(" ", "$$$ " if is_junk else " "), url
    )


def doubtful(doc_id, url):
    return make_doc(doc_id, make_prose("doubtful", 60).replace(" ", "$$$ ", 22), url)


@pytest.fixture(scope="module")
def classifier(spark):
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, n % 2) for n in range(100)] * 2 + [(None, 0), (5, None)],
    )
    return fit_classifier(
        make_corpus(spark, [make_page(n, n % 2 == 0) for n in range(100)]),
        labels_df,
        JUNK,
        max_examples=80,
    )


def test_accuracy_on_held_out_docs(spark, data_dir):
    docs_df, labels_df = (
        queries.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_classifier(docs_df, labels_df.where("doc_id % 4 != 0"), queries.FLAWS)
    held_out_df = score_documents(docs_df, model, queries.HOST, queries.PATH).join(
        labels_df.where("doc_id % 4 = 0"), "doc_id"
    )
    quality_accuracy, toxicity_accuracy, clean_keep_rate = held_out_df.selectExpr(
        "avg(int((p_low_quality > 0.5) = (quality = 0)))",
        "avg(int((p_toxic > 0.5) = (toxic = 1)))",
        "avg(int(keep)) FILTER (WHERE quality = 1 AND toxic = 0)",
    ).first()
    assert (
        quality_accuracy >= 0.97
        and toxicity_accuracy >= 0.95
        and clean_keep_rate >= 0.98
    )


def test_unseen_words_with_known_stem_are_scored_by_density(spark):
    def make_doc_with_stem(doc_id, length, n_terms):
        """Build a document with synthetic terms that share a stem and occur only once; odd IDs get the toxic stem."""
        stem = "grumb" if doc_id % 2 else "plonk"
        return make_doc(
            doc_id,
            " ".join(
                [
                    *words(doc_id, length),
                    *(f"{stem}{n}x{doc_id}" for n in range(n_terms)),
                ]
            ),
        )

    labels_df = make_df(spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(80)])
    docs_df = make_corpus(
        spark,
        [
            *(
                make_doc_with_stem(n, 100 + n % 7 * 200, 3 + n % 7 * 6)
                for n in range(100)
            ),
            make_doc_with_stem(101, 9000, 1),
        ],
    )
    scored_df = score_documents(
        docs_df,
        fit_classifier(docs_df, labels_df, {"rude": "quality = 0"}),
        "source",
        "lang",
    )
    assert sorted(
        row_multiset(scored_df.where("doc_id >= 80 AND NOT keep"), "doc_id")
    ) == [(n,) for n in range(81, 100, 2)]


def test_term_counts_match_reference():
    texts = ["", make_prose(1, 300), " \n", "Ñandúes ñandú ñAND ña ña"]
    expected = Counter(
        (i, hash_strings(pa.array([term])).view(np.int64)[0])
        for i, text in enumerate(texts)
        for word in text.lower().split()
        for term in {word, *(word[:size] for size in STEM_LENGTHS)}
    )
    all_terms = np.unique([term for _, term in expected])
    for term_filter in (None, all_terms[::3], all_terms[:0]):
        counts = count_terms(split_words(pa.array(texts)), term_filter)
        actual = dict(zip(zip(counts.text, counts.hashes[counts.term]), counts.uses))
        assert actual == {
            key: count
            for key, count in expected.items()
            if term_filter is None or key[1] in term_filter
        }
    assert not extract_features(pa.array(["", " "]), [all_terms]).any()


def test_host_and_path_priors_decide_borderline_text(spark, classifier):
    rows = [
        make_page(1000 + n, n % 8 >= 4, f"https://site{n % 8}.test/{n % 3}/x")
        for n in range(480)
    ]
    rows += [
        make_page(
            2000 + n, n % 2, f"https://mixed.test/{'forum' if n % 2 else 'news'}/{n}"
        )
        for n in range(80)
    ]
    rows += [make_page(3000, True, "https://sparse.test/a/x")]
    url_prefixes = [
        "site0.test/new",
        "mixed.test/news",
        "unseen.test/a",
        "sparse.test/b",
    ]
    url_prefixes += ["mixed.test/forum", "WWW.site7.test/new"]
    rows += [
        doubtful(doc_id, f"https://{prefix}/x")
        for doc_id, prefix in enumerate(url_prefixes)
    ]
    scored_df = score_documents(
        make_corpus(spark, rows), classifier, url_host("source"), url_section("source")
    )
    borderline_rows = scored_df.where("doc_id < 9").orderBy("doc_id").collect()
    good_host, good_path, unseen, sparse, bad_path, bad_host = borderline_rows

    assert (
        np.ptp([row.junk_text for row in borderline_rows]) < 1e-9
        and 0.1 < unseen.junk_text < 0.9
    )
    assert good_host.keep and good_path.keep and not bad_path.keep and not bad_host.keep
    assert unseen.junk_path == pytest.approx(
        scored_df.agg(F.avg("junk_text")).first()[0]
    )
    assert unseen.junk_host < sparse.junk_host < 0.75 < bad_host.junk_host


def test_weights_minimize_regularized_loss(spark):
    rows = [make_page(n, n % 2 == 0) for n in range(40)]
    is_junk = np.array([n % 2 == 0 or n % 9 == 0 for n in range(40)])
    model = fit_classifier(
        make_corpus(spark, rows),
        make_df(spark, LABELS_SCHEMA, enumerate(1 - is_junk)),
        JUNK,
    )
    features = extract_features(pa.array([row[1] for row in rows]), model.lexicons)
    is_shape_feature = feature_lexicon_indices(model.lexicons) < 0
    center = features.mean(0) * is_shape_feature
    scale = np.where(is_shape_feature, features.std(0).clip(0.05), 1)

    def loss(intercept, *weights):
        log_odds = intercept + (features - center) / scale @ weights
        penalty = (intercept + 2.2) ** 2 + sum(weight**2 for weight in weights)
        return (
            sum(
                np.log1p(np.exp(-logit if label else logit))
                for logit, label in zip(log_odds, is_junk)
            )
            + penalty / 4
        )

    params = np.append(
        model.intercepts[0] + center @ model.weights[:, 0], model.weights[:, 0] * scale
    )
    assert all(
        loss(*params) < loss(*params + step * axis)
        for axis in np.eye(len(params))
        for step in (-1e-3, 1e-3)
    )


def reference_prior_weight(groups):
    """Estimate the prior weight by the method of moments from (group probabilities, parent probabilities) pairs."""
    excess_variance = max_excess_variance = 0
    for group_probs, parent_probs in groups:
        sampling_variance = (
            np.mean(parent_probs)
            * (1 - np.mean(parent_probs))
            * (1 - len(group_probs) / len(parent_probs))
        )
        excess_variance += (
            len(group_probs) * (np.mean(group_probs) - np.mean(parent_probs)) ** 2
            - sampling_variance
        )
        max_excess_variance += sampling_variance * (len(group_probs) - 1)
    return max_excess_variance / excess_variance - 1


def test_posteriors_match_per_document_reference(spark, classifier):
    rng = np.random.default_rng(0)
    hosts = rng.geometric(0.15, 900)
    paths = rng.integers(3, size=900)
    junk_rates = rng.beta(
        *np.array(
            [
                host_rates := rng.uniform(0.15, 0.85, (hosts.max() + 1, 1)),
                1 - host_rates,
            ]
        )
        * [5, 5, 5]
    )
    pages = [
        make_page(n, rng.random() < junk_rates[host_path])[1]
        for n, host_path in enumerate(zip(hosts, paths))
    ]
    docs_df = make_corpus(
        spark,
        [
            make_doc(n, text, str(hosts[n]), str(paths[n]))
            for n, text in enumerate(pages)
        ],
    )
    odds = np.exp(
        classifier.log_odds(extract_features(pa.array(pages), classifier.lexicons))[
            :, 0
        ]
    )
    text_probs = odds / (1 + odds)
    host_weight = reference_prior_weight(
        (text_probs[hosts == host], text_probs) for host in set(hosts)
    )
    host_paths = set(zip(hosts, paths))
    path_weight = reference_prior_weight(
        (text_probs[(hosts == h) & (paths == p)], text_probs[hosts == h])
        for h, p in host_paths
    )
    assert 2 < min(host_weight, path_weight) and max(host_weight, path_weight) < 50

    for row in score_documents(docs_df, classifier, "source", "lang").collect():
        same_host = hosts == hosts[row.doc_id]
        same_path = paths == paths[row.doc_id]
        other_path_probs = text_probs[same_host & ~same_path]
        sibling_probs = text_probs[
            same_host & same_path & (np.arange(900) != row.doc_id)
        ]
        host_prior = (host_weight * text_probs.mean() + other_path_probs.sum()) / (
            host_weight + len(other_path_probs)
        )
        path_prior = (path_weight * host_prior + sibling_probs.sum()) / (
            path_weight + len(sibling_probs)
        )
        posterior_odds = (
            path_prior
            / (1 - path_prior)
            * odds[row.doc_id]
            / np.exp(classifier.base_log_odds[0])
        )
        assert (row.junk_host, row.junk_path, row.p_junk) == pytest.approx(
            (host_prior, path_prior, posterior_odds / (1 + posterior_odds))
        )
        assert row.keep == (posterior_odds <= 1)


def test_sites_with_equal_junk_rates_get_equal_priors(spark, classifier):
    docs_df = make_corpus(
        spark, [make_page(1000 + n, n % 2, f"site{n // 10}") for n in range(200)]
    )
    priors = [
        row.junk_path
        for row in score_documents(docs_df, classifier, "source", "lang").collect()
    ]
    assert np.ptp(priors) < 1e-4


def test_scores_edge_case_docs_and_preserves_columns(spark, classifier, no_broadcasts):
    docs_df = make_corpus(
        spark,
        [
            make_page(1, True),
            make_doc(2, make_prose(2, 60), None, None),
            *EDGE_CASE_DOCS,
        ],
    )
    scored_df, filtered_df = (
        transform(docs_df, classifier, "source", "lang")
        for transform in (score_documents, drop_rejected)
    )
    assert row_multiset(scored_df, "doc_id") == row_multiset(docs_df, "doc_id")
    assert set(row_multiset(scored_df.where("p_junk IS NULL"), "doc_id", "keep")) == {
        (n, False) for n in (9001, 9002, 9003, None)
    }
    assert row_multiset(filtered_df) <= row_multiset(docs_df) and row_multiset(
        filtered_df, "doc_id"
    ) == row_multiset(scored_df.where("keep"), "doc_id")
    assert [row_multiset(filtered_df, "doc_id")[n,] for n in (1, 2, 9004)] == [0, 1, 2]


@pytest.mark.parametrize(
    "rows", [[make_page(1, True), make_page(2, False)], []], ids=["unlabelled", "empty"]
)
def test_rejects_no_docs_without_labels(spark, rows):
    docs_df = make_corpus(spark, rows)
    untrained_model = fit_classifier(docs_df, make_df(spark, LABELS_SCHEMA, []), JUNK)
    assert drop_rejected(docs_df, untrained_model, "source", "lang").count() == len(
        rows
    )
