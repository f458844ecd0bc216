"""Jobs that persist reusable artifacts: a trained model, marker loadings and carrier sketches."""

import json
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cnvlake.plans import confirmation
from cnvlake.plans.association import principal_components
from cnvlake.plans.carriers import carrier_sketches, estimated_carriers
from cnvlake.session import checkpoint, run_concurrently
from cnvlake.sources.calls import read_calls
from cnvlake.sources.databases import GENE_HIT_COLUMNS, read_cnv_db, read_gene_db
from cnvlake.sources.dataset import filter_by_build, filter_single_build
from cnvlake.sources.headings import cast_columns
from cnvlake.sources.schemas import VALIDATIONS
from cnvlake.sources.store import publish, publish_text
from cnvlake.sources.tables import Source, read_table, stored, write_table


def learn_confirmation(
    spark: SparkSession,
    cnv_db: Source,
    validations: Source,
    test_from: str,
    output: str,
) -> DataFrame:
    """Train a call confirmation model on lab validation results and score every finding.

    Validations at or after the `test_from` timestamp form the holdout set. Writes the model to
    `<output>/model` and its holdout metrics to `<output>/metrics.json`.
    """
    calls = read_cnv_db(spark, cnv_db)
    lab_results = cast_columns(read_table(spark, validations), VALIDATIONS)
    labels = confirmation.labels(lab_results, test_from)
    labelled_calls = labels.join(calls, "semi", may_be_skewed=False)
    labelled_features = checkpoint(
        labels.join_partitioned(confirmation.build_finding_features(labelled_calls))
    )
    model = confirmation.fit_confirmation_model(
        labelled_features.where("fold = 'train'")
    )

    def write_holdout_metrics() -> None:
        metrics = confirmation.compute_holdout_metrics(
            confirmation.with_probability(labelled_features, model)
        )
        publish_text(spark, f"{output}/metrics.json", json.dumps(metrics, indent=2))

    run_concurrently(
        spark,
        partial(publish, spark, f"{output}/model", model.save),
        write_holdout_metrics,
    )
    findings = labels.join_partitioned(
        confirmation.build_finding_features(calls), "left"
    )
    return confirmation.with_probability(findings.fillna({"fold": "unlabelled"}), model)


def score_calls(
    spark: SparkSession, cnv_db: Source, model: str, output: str
) -> DataFrame:
    """Write each finding's confirmation probability, predicted by a model saved by `learn_confirmation`."""
    findings = confirmation.build_finding_features(read_cnv_db(spark, cnv_db))
    return stored(
        confirmation.with_probability(findings, PipelineModel.load(model)), output
    )


def project_samples(
    spark: SparkSession, calls: Source, build: str, output: str, n_axes: int = 2
) -> DataFrame:
    """Project samples onto the principal components of common-variant carrier status.

    Writes the scores to `<output>/scores.parquet`. Each marker's mean, standard deviation and loadings
    are written to `<output>/markers.parquet` so that new samples can be projected later.
    """
    components = principal_components(
        filter_by_build(read_calls(spark, calls), build), n_axes
    )
    write_table(components.markers, f"{output}/markers.parquet")
    return stored(components.scores, f"{output}/scores.parquet")


def sketch_carriers(
    spark: SparkSession,
    calls: Source,
    gene_db: Source,
    output: str,
    build: str | None = None,
) -> DataFrame:
    """Write a cardinality sketch of the carriers for each cohort, gene and type.

    `build` is the gene database's genome build. It is required if the calls span both builds.
    """
    calls = filter_single_build(read_calls(spark, calls), build)
    return stored(
        carrier_sketches(calls, read_gene_db(spark, gene_db, GENE_HIT_COLUMNS)), output
    )


def estimate_carriers(spark: SparkSession, sketches: Source, output: str) -> DataFrame:
    """Merge stored sketches to estimate distinct carriers per gene without scanning the calls."""
    return stored(estimated_carriers(read_table(spark, sketches)), output)
