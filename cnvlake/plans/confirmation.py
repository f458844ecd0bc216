"""Analyze and predict laboratory confirmation of calls. A finding is one variant in one sample."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.calls import (
    EXPLODE_CNV_TYPES,
    IS_IN_RELIABLE_SEQUENCE,
    LENGTH,
    QUALITY_COLUMN,
)
from cnvlake.functions.parsing import finite
from cnvlake.functions.sql import exprs, literal
from cnvlake.operators.lookup import Lookup
from cnvlake.plans.calls import valid_calls
from cnvlake.session import checkpoint

FINDING_KEYS = ["sample_id", "cnv_id"]

# Per-call model features, each transformed to be roughly linear in the log odds.
_MEASUREMENTS = {
    "log_length": f"ln({LENGTH})",
    "is_duplication": "double(cnv_type = 'DUP')",
    "problematic_overlap": "problematic_regions_overlap",
    "log_probes": "log1p(num_probes)",
    "log_confidence": "log1p(confidence)",
    "signal": "tanh(if(cnv_type = 'DUP', log_ratio, -log_ratio))",
    "copy_change": "log1p(abs(copy_number - 2L))",
    "second_caller": "if(two_algorithm_overlap BETWEEN 0 AND 1, two_algorithm_overlap, NULL)",
}
_FEATURES = [*_MEASUREMENTS, *(f"lacks_{name}" for name in _MEASUREMENTS)]


def get_latest_validations(validations: DataFrame) -> DataFrame:
    """Return `confirmed` and `tested_at` from the latest conclusive test of each finding."""
    return (
        validations.where("confirmed IS NOT NULL")
        .groupBy(*FINDING_KEYS)
        .agg(F.expr("max(struct(tested_at, validation_id, confirmed)) AS latest"))
        .select(*FINDING_KEYS, "latest.confirmed", "latest.tested_at")
    )


def threshold_sweep(
    cnv_db: DataFrame,
    validations: DataFrame,
    threshold_pcts: Sequence[int] = range(0, 101, 10),
) -> DataFrame:
    """Compute retained findings, retained samples and the confirmation rate per CNV type and quality threshold."""
    # Count each finding and sample once, at the highest threshold it passes, then roll up to the lower thresholds.
    when_clauses = " ".join(
        f"WHEN {QUALITY_COLUMN} >= {pct} / 100 THEN {pct}"
        for pct in sorted(threshold_pcts)[::-1]
    )
    calls = (
        valid_calls(cnv_db)
        .where(f"{IS_IN_RELIABLE_SEQUENCE} AND {QUALITY_COLUMN} IS NOT NULL")
        .selectExpr("cnv_type", *FINDING_KEYS, f"CASE {when_clauses} END AS ceiling")
    )
    max_threshold = F.expr("max(ceiling) AS ceiling")
    # Finding keys are nearly unique, so partial aggregation before the shuffle would only spill.
    finding_counts = (
        Lookup(get_latest_validations(validations).drop("tested_at"), FINDING_KEYS)
        .join_partitioned(
            calls.repartition(*FINDING_KEYS)
            .groupBy("cnv_type", *FINDING_KEYS)
            .agg(max_threshold),
            "left",
        )
        .groupBy("cnv_type", "ceiling")
        .agg(
            *exprs(
                "count(*) AS kept_findings",
                "count(confirmed) AS n_tested",
                "count_if(confirmed) AS n_confirmed",
            )
        )
    )
    sample_counts = (
        calls.groupBy("cnv_type", "sample_id")
        .agg(max_threshold)
        .groupBy("cnv_type", "ceiling")
        .agg(F.expr("count(*) AS kept_samples"))
    )
    count_columns = "kept_findings", "kept_samples", "n_tested", "n_confirmed"
    agg_exprs = (
        f"coalesce(sum({name}) FILTER (WHERE ceiling >= threshold_pct), 0) AS {name}"
        for name in count_columns
    )
    return (
        finding_counts.unionByName(sample_counts, allowMissingColumns=True)
        .unionByName(
            cnv_db.sparkSession.sql(f"SELECT {EXPLODE_CNV_TYPES}"),
            allowMissingColumns=True,
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, threshold_pcts))})) AS threshold_pct",
        )
        .groupBy("cnv_type", "threshold_pct")
        .agg(*exprs(*agg_exprs))
        .selectExpr("*", "try_divide(n_confirmed, n_tested) AS confirmed_share")
    )


def build_finding_features(cnv_db: DataFrame) -> DataFrame:
    """Average the call measurements per finding, imputing missing values as 0 and flagging them in `lacks_*`."""
    # Finding keys are nearly unique, so partial aggregation before the shuffle would only widen the rows and spill.
    return (
        valid_calls(cnv_db)
        .repartition(*FINDING_KEYS)
        .selectExpr(
            *FINDING_KEYS,
            *(f"{expr} AS {name}" for name, expr in _MEASUREMENTS.items()),
        )
        .groupBy(*FINDING_KEYS)
        .agg(*exprs(*(f"avg({finite(name)}) AS {name}" for name in _MEASUREMENTS)))
        .selectExpr(
            "*", *(f"double({name} IS NULL) AS lacks_{name}" for name in _MEASUREMENTS)
        )
        .fillna(0.0, list(_MEASUREMENTS))
    )


def labels(validations: DataFrame, holdout_start: str) -> Lookup:
    """Return each tested finding's `fold` and `label`, holding out those last tested at or after `holdout_start`."""
    fold = (
        f"if(tested_at < timestamp({literal(holdout_start)}), 'train', 'test') AS fold"
    )
    return Lookup(
        get_latest_validations(validations).selectExpr(
            *FINDING_KEYS, fold, "confirmed AS label"
        ),
        FINDING_KEYS,
    )


def fit_confirmation_model(training: DataFrame) -> PipelineModel:
    """Fit a lightly regularized logistic regression that predicts `label` from the finding features."""
    # Laplace smoothing: one all-zero example per class keeps the fit well defined when labels are scarce.
    prior = training.sparkSession.sql(
        f"SELECT explode(array(0D, 1D)), {', '.join(['0D'] * len(_FEATURES))}"
    )
    examples = checkpoint(
        training.selectExpr("double(label) AS label", *_FEATURES).union(prior)
    )
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.003, tol=1e-5, probabilityCol="chances"),
    ]
    return Pipeline(stages=stages).fit(examples)


def with_probability(findings: DataFrame, model: PipelineModel) -> DataFrame:
    """Score findings, replacing their feature columns with the predicted confirmation `probability`."""
    passthrough_columns = [name for name in findings.columns if name not in _FEATURES]
    return model.transform(findings).select(
        *passthrough_columns, vector_to_array("chances")[1].alias("probability")
    )


def compute_holdout_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Evaluate test fold predictions against a baseline that always predicts the training confirmation rate."""
    train_filter = "FILTER (WHERE fold = 'train')"
    test_filter = "FILTER (WHERE fold = 'test')"
    metrics = (
        predictions.agg(
            *exprs(
                f"count(*) {train_filter} AS n_train",
                f"count(*) {test_filter} AS n_test",
                f"avg(double(label)) {train_filter} AS train_share",
                f"avg(double(label)) {test_filter} AS test_share",
                f"avg(pow(probability - double(label), 2)) {test_filter} AS squared_error",
            )
        )
        .selectExpr(
            "*",
            "test_share * (1 - 2 * train_share) + pow(train_share, 2) AS baseline_squared_error",
        )
        .first()
        .asDict()
    )
    test_predictions = predictions.where("fold = 'test'").selectExpr(
        "double(label) AS label", "probability"
    )
    has_both_classes = 0 < (metrics["test_share"] or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return metrics | {
        "area_under_roc": (
            evaluator.evaluate(test_predictions) if has_both_classes else None
        )
    }
