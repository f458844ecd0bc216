"""Validate fitted models against dense NumPy reference implementations and held-out labels."""

import json
import math
import random
from datetime import UTC, datetime

import numpy as np
import pytest

from cnvlake.jobs.models import learn_confirmation, project_samples, score_calls
from cnvlake.operators.blocked_axes import blocked_principal_axes
from cnvlake.operators.principal_axes import principal_axes
from cnvlake.operators.regression import fit_glm
from cnvlake.plans.association import principal_components
from cnvlake.plans.calls import call_database, region_coverage
from cnvlake.queries import models
from cnvlake.queries.sql import prepend_ctes
from tests.builders import (
    EDGE_CASE_CALLS,
    row_multiset,
    make_call,
    make_df,
    region,
    table,
)
from tests.comparison import connect


def fit_glm_newton(observations, family):
    """Fit a GLM to (response, terms...) rows by Newton's method and return coefficients and standard errors."""
    data = np.array(observations, dtype=float)
    response = data[:, 0]
    design = np.column_stack([np.ones(len(data)), data[:, 1:]])
    coefficients = np.zeros(design.shape[1])
    for _ in range(100):
        rate = np.exp(design @ coefficients)
        mean, variance = (
            (rate, rate)
            if family == "poisson"
            else (rate / (1 + rate), rate / (1 + rate) ** 2)
        )
        covariance = np.linalg.inv(design.T @ (design * variance[:, None]))
        coefficients += covariance @ design.T @ (response - mean)
    return coefficients, np.sqrt(np.diag(covariance))


@pytest.mark.parametrize("family", ["binomial", "poisson"])
def test_glm_matches_maximum_likelihood_estimate(spark, family):
    rng = np.random.default_rng(1)
    x = rng.normal(size=300)
    z = rng.uniform(8, 14, 300)
    rate = np.exp(0.7 * x + 0.2 * z - 3)
    y = rng.poisson(rate) if family == "poisson" else rng.binomial(1, rate / (1 + rate))
    rows = list(zip(y.tolist(), x.tolist(), z.tolist()))
    estimates = fit_glm(
        make_df(spark, "y long, x double, z double", rows), "y", ["x", "z"], family
    )
    np.testing.assert_allclose(
        [estimate[1:] for estimate in estimates],
        np.transpose(fit_glm_newton(rows, family)),
        atol=1e-6,
    )


@pytest.mark.parametrize(
    ("family", "rows"),
    [
        pytest.param("binomial", [], id="no rows"),
        pytest.param("binomial", [(0, 2), (1, 2), (1, 2)], id="constant term"),
        pytest.param("binomial", [(0, 1), (0, 2), (1, 3), (1, 4)], id="separated"),
        pytest.param(
            "binomial", [(0, 0), (1, 0), (1, 1), (1, 1)], id="partly separated"
        ),
        pytest.param("binomial", [(1, 0), (1, 1), (1, 2)], id="one outcome"),
        pytest.param("poisson", [(0, 1), (0, 2), (0, 3)], id="no events"),
        pytest.param("poisson", [(0, 1), (0, 2), (4, 3)], id="events only at the edge"),
    ],
)
def test_glm_returns_nulls_without_a_unique_finite_estimate(spark, family, rows):
    estimates = fit_glm(make_df(spark, "y long, x double", rows), "y", ["x"], family)
    assert estimates == [("intercept", None, None), ("x", None, None)]


def test_burden_risk_model_matches_reference(spark, either_dir):
    subjects_sql = """SELECT affected, upper(sex) = 'M', ln(1 + del_inverse_loeuf), ln(1 + dup_inverse_loeuf)
                  FROM sample_burden JOIN cohort_samples USING (sample_id)
                  WHERE affected IS NOT NULL AND upper(sex) IN ('F', 'M')"""
    rows = connect(either_dir).sql(prepend_ctes(subjects_sql)).fetchall()
    coefficients, std_errors = fit_glm_newton(rows, "binomial")
    fitted = models.fit_burden_risk_model(spark, either_dir).collect()
    assert [row.term for row in fitted] == [
        "intercept",
        "male",
        "del_burden",
        "dup_burden",
    ]
    assert {row[4:] for row in fitted} == {(len(rows), sum(row[0] for row in rows))}
    expected = np.column_stack([coefficients, np.exp(coefficients), std_errors])
    np.testing.assert_allclose([row[1:4] for row in fitted], expected, atol=1e-6)


def test_carrier_rate_model_matches_reference(spark, either_dir):
    genes_sql = """SELECT cnv_type, coalesce(carriers, 0), loeuf, ln(transcript_stop - transcript_start + 1)
               FROM gene_strata LEFT JOIN rare_carrier_counts USING (gene_id, cnv_type)
               JOIN transcript_details ON transcript_id = transcript AND genome_version = 'GRCh38'
               WHERE NOT filtered AND loeuf IS NOT NULL"""
    observations = connect(either_dir).sql(prepend_ctes(genes_sql)).fetchall()
    fitted = models.fit_carrier_rate_model(spark, either_dir).collect()
    for cnv_type in ("DEL", "DUP"):
        rows = [row[1:] for row in observations if row[0] == cnv_type]
        expected = [
            (value, math.exp(value), len(rows))
            for value in fit_glm_newton(rows, "poisson")[0]
        ]
        np.testing.assert_allclose(
            [row[2:] for row in fitted if row.cnv_type == cnv_type], expected, atol=1e-6
        )


def assert_principal_scores(scores, carrier_pairs):
    """Assert that `scores` match a dense SVD of the (sample, variant) `carrier_pairs`, up to sign."""
    samples, sample_indices = np.unique(
        [sample for sample, _ in carrier_pairs], return_inverse=True
    )
    _, variant_indices = np.unique(
        [variant for _, variant in carrier_pairs], return_inverse=True
    )
    matrix = np.zeros((len(samples), variant_indices.max() + 1), dtype=bool)
    matrix[sample_indices, variant_indices] = True
    matrix = matrix[
        :, 100 * np.minimum(matrix.sum(0), (~matrix).sum(0)) >= len(samples)
    ]
    u, singular_values, _ = np.linalg.svd(
        (matrix - matrix.mean(0)) / matrix.std(0), full_matrices=False
    )
    scores = sorted(scores.collect())
    assert [row[:2] for row in scores] == list(zip(samples, matrix.sum(1)))
    np.testing.assert_allclose(
        np.abs([row[2:] for row in scores]),
        np.abs(u * singular_values)[:, :2],
        atol=1e-6,
    )


def test_pca_projects_samples_using_common_variants(spark, tmp_path):
    rng = random.Random(2)
    rates = {
        (f"s{n}", end): 0.5 if n % 3 == end % 3 else 0.1
        for n in range(200)
        for end in range(10, 22)
    }
    carrier_pairs = [pair for pair, rate in rates.items() if rng.random() < rate]
    carrier_pairs += (
        [(f"s{n}", 5) for n in range(201)] + [("s0", 99)] + carrier_pairs[:30]
    )
    calls = table(
        spark,
        "cnv_calls",
        [make_call(sample, 1, end) for sample, end in carrier_pairs] + EDGE_CASE_CALLS,
    )
    assert_principal_scores(
        project_samples(spark, calls, "GRCh38", str(tmp_path)), carrier_pairs
    )
    markers = spark.read.parquet(f"{tmp_path}/markers.parquet")
    assert markers.selectExpr(
        "count(mean + deviation)", "sum(loading1 * loading1)"
    ).first() == (12, pytest.approx(1))


@pytest.mark.parametrize(
    ("carriers", "scores"), [("a", {(1, 1, 0): 1, (0, -1, 0): 1}), ("", {(0, 0, 0): 2})]
)
def test_components_beyond_matrix_rank_score_zero(spark, tmp_path, carriers, scores):
    calls = [make_call(sample, 1, 5) for sample in "ab"] + [
        make_call(sample, 1, 9) for sample in carriers
    ]
    projected = project_samples(
        spark, table(spark, "cnv_calls", calls), "GRCh38", str(tmp_path)
    )
    assert row_multiset(projected, "n_markers", "pc1", "pc2") == scores


def test_axes_converge_when_markers_exceed_block_width(spark):
    rng = np.random.default_rng(3)
    matrix = (
        rng.random((400, 30))
        < rng.uniform(0.05, 0.9, (3, 30))[rng.integers(3, size=400)]
    )
    df = make_df(
        spark, "ones array<int>", [(np.flatnonzero(row).tolist(),) for row in matrix]
    )
    axes = principal_axes(df, len(matrix), matrix.mean(0), 2, block_width=8)
    correlation = np.corrcoef(matrix.T)
    np.testing.assert_allclose(
        axes.T @ correlation @ axes,
        np.diag(np.linalg.eigvalsh(correlation)[:-3:-1]),
        atol=1e-3,
    )


def test_blocked_axes_converge_with_fewer_vectors_than_columns(spark):
    rng = np.random.default_rng(3)
    matrix = (rng.random((3, 40)) < 0.5)[rng.integers(3, size=60)] ^ (
        rng.random((60, 40)) < 0.01
    )
    matrix = matrix[:, matrix.std(0) > 0]
    nonzero_entries = make_df(
        spark, "row long, column long", np.argwhere(matrix).tolist()
    )
    column_means = make_df(spark, "column long, mean double", enumerate(matrix.mean(0)))
    loadings_df = blocked_principal_axes(
        nonzero_entries, column_means, len(matrix), 2, block_size=16, width=8
    )
    axes = np.array([row.loadings for row in sorted(loadings_df.collect())])
    correlation = np.corrcoef(matrix.T)
    np.testing.assert_allclose(
        axes.T @ correlation @ axes,
        np.diag(np.linalg.eigvalsh(correlation)[:-3:-1]),
        atol=1e-3,
    )


def test_pca_handles_large_marker_count(spark):
    pairs_df = spark.range(110_000).selectExpr(
        "concat('s', int(sqrt(id % 30))) AS sample_id", "id + 1 AS end_pos"
    )
    pairs_df = pairs_df.union(
        pairs_df.where("end_pos % 7 = 0").selectExpr("'other'", "end_pos")
    )
    calls = pairs_df.selectExpr(
        "*", "'chr1' AS chrom", "1L AS start_pos", "'DEL' AS cnv_type"
    )
    components = principal_components(calls)
    assert_principal_scores(components.scores, pairs_df.collect())
    totals = components.markers.selectExpr(
        "count(mean + deviation)", "sum(loading2 * loading2)"
    ).first()
    assert totals == (110_000, pytest.approx(1))


def test_dataset_principal_components_match_dense_svd(spark, data_dir, duck):
    carrier_pairs = duck.sql(
        prepend_ctes(
            "SELECT sample_id, cnv_id FROM valid_calls WHERE genome_version = 'GRCh38'"
        )
    )
    assert_principal_scores(
        models.sample_principal_components(spark, data_dir), carrier_pairs.fetchall()
    )


def test_confirmation_model_beats_baseline_on_held_out_data(spark, data_dir, duck):
    predictions = models.learn_call_confirmation(spark, data_dir).toPandas()
    expected = duck.sql(
        prepend_ctes("SELECT DISTINCT sample_id, cnv_id FROM valid_calls")
    ).fetchall()
    assert sorted(zip(predictions.sample_id, predictions.cnv_id)) == sorted(expected)
    assert predictions.probability.between(0, 1).all()
    test_fold = predictions[predictions.fold == "test"]
    labels = test_fold.label.to_numpy(bool)
    probabilities = test_fold.probability.to_numpy()
    assert (
        len(test_fold) >= 200
        and (probabilities[labels][:, None] > probabilities[~labels]).mean() >= 0.75
    )
    train_positive_rate = predictions[predictions.fold == "train"].label.mean()
    assert np.mean((probabilities - labels) ** 2) < np.mean(
        (train_positive_rate - labels) ** 2
    )


def test_held_out_labels_do_not_leak_into_saved_model(spark, tmp_path):
    train_ts = datetime(2024, 5, 14, 23, 59, tzinfo=UTC)
    test_ts = datetime(2024, 5, 15, tzinfo=UTC)
    calls = [
        make_call(f"s{n}", 1, 100, confidence=(2.0, 80.0)[n % 2]) for n in range(60)
    ]
    calls += [
        make_call("unmeasured", 1, 100),
        make_call(
            "wild", 1, 100, confidence=math.nan, log_ratio=math.inf, num_probes=-4
        ),
    ]
    coverage = region_coverage(table(spark, "genome_regions", [region(0, 9)]))
    cnv_db = call_database(
        table(spark, "cnv_calls", calls * 2 + EDGE_CASE_CALLS), coverage
    )

    def train_and_score(held_out_label, subdir):
        validations = [
            (n, f"s{n}", "chr1_1_100_DEL", "qpcr", n % 2 == 1, train_ts)
            for n in range(50)
        ]
        validations += [
            (100 + n, f"s{n}", "chr1_1_100_DEL", "qpcr", held_out_label(n), test_ts)
            for n in range(40, 60)
        ]
        validations += [
            (200, "s0", "chr1_1_100_DEL", "qpcr", None, test_ts),
            (201, "s1", "miscopied", "qpcr", True, test_ts),
        ]
        validations = table(spark, "call_validations", validations)
        scored = learn_confirmation(
            spark, cnv_db, validations, models.HELD_OUT_FROM, str(tmp_path / subdir)
        )
        assert row_multiset(scored, "fold") == {
            ("train",): 40,
            ("test",): 20,
            ("unlabelled",): 2,
        }
        return dict(scored.select("sample_id", "probability").collect())

    probabilities = train_and_score(lambda n: n % 2 == 1, "as expected")
    assert probabilities == pytest.approx(
        train_and_score(lambda n: n % 2 == 0, "reversed")
    )
    assert all(0 <= probability <= 1 for probability in probabilities.values())
    assert (
        json.loads((tmp_path / "as expected/metrics.json").read_text())[
            "area_under_roc"
        ]
        == 1
    )
    rescored = score_calls(
        spark, cnv_db, f"{tmp_path}/as expected/model", f"{tmp_path}/scores.parquet"
    )
    assert dict(rescored.select("sample_id", "probability").collect()) == pytest.approx(
        probabilities
    )


def test_probability_defaults_to_half_without_validations(spark, tmp_path):
    coverage = region_coverage(table(spark, "genome_regions", []))
    cnv_db = call_database(table(spark, "cnv_calls", [make_call("s", 1, 9)]), coverage)
    validations = table(spark, "call_validations", [])
    scored = learn_confirmation(
        spark, cnv_db, validations, models.HELD_OUT_FROM, str(tmp_path)
    )
    assert scored.collect() == [("s", "chr1_1_9_DEL", "unlabelled", None, 0.5)]
