"""Train, save and evaluate the models."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmlake.models import imputation
from firmlake.models.cities import cluster_cities
from firmlake.sources.tables import write_replace
from firmlake.workspace import run_concurrently, stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImputationResult:
    """Predictions, with test-set metrics for the model (`score`) and a naive `baseline`."""

    predictions: DataFrame
    score: float | None
    baseline: float | None


def impute_natures(
    raw_companies: DataFrame, natures: DataFrame, root: str
) -> ImputationResult:
    """Predict missing legal natures, saving `model` and `predictions` under `root`.

    The score is accuracy; the baseline always predicts the most frequent code.
    """
    return _impute(
        imputation.build_nature_examples(raw_companies, natures),
        imputation.fit_nature_model,
        imputation.predict_natures,
        root,
        predicted="natureza_prevista",
        plain_guess="mode(natureza_juridica, true)",
        score="avg(if(papel = 'test', CAST(natureza_juridica = {} AS INT), NULL))",
    )


def impute_capital(raw_companies: DataFrame, root: str) -> ImputationResult:
    """Estimate missing capital, saving `model` and `predictions` under `root`.

    The score is the RMSE of log capital; the baseline always predicts the geometric mean.
    """
    return _impute(
        imputation.build_capital_examples(raw_companies),
        imputation.fit_capital_model,
        imputation.predict_capital,
        root,
        predicted="capital_estimado",
        plain_guess="exp(avg(ln(capital_social)))",
        score="sqrt(avg(if(papel = 'test', pow(ln(capital_social) - ln({}), 2), NULL)))",
    )


def group_cities(establishments: DataFrame, profiles_target: str) -> DataFrame:
    """Cluster cities by economic activity, writing each cluster's mean profile to a table."""
    clusters = cluster_cities(establishments)
    write_replace(clusters.profiles, profiles_target)
    return clusters.cities


def _impute(
    examples: DataFrame,
    fit: Callable[[DataFrame], PipelineModel],
    predict: Callable[[PipelineModel | None, DataFrame], DataFrame],
    root: str,
    *,
    predicted: str,
    plain_guess: str,
    score: str,
) -> ImputationResult:
    spark = examples.sparkSession
    staged = stage(examples, training=expr("count_if(papel = 'train')"))
    train_df = staged.frame.filter("papel = 'train'")
    inference_df = staged.frame.filter("papel != 'train'")
    if not staged.metrics["training"]:
        log.warning("there are no companies to learn from")
        return ImputationResult(predict(None, inference_df), None, None)

    model, baseline_value = run_concurrently(
        spark,
        lambda: fit(train_df),
        lambda: train_df.selectExpr(plain_guess).first()[0],
    )
    metrics = {
        "score": expr(score.format(predicted)),
        "baseline": expr(score.format(baseline_value)),
    }
    written, _ = run_concurrently(
        spark,
        lambda: write_replace(
            predict(model, inference_df), f"{root}/predictions", **metrics
        ),
        lambda: model.write().overwrite().save(f"{root}/model"),
    )
    staged.discard()
    log.info("held-out results for %s: %s", predicted, written.metrics)
    return ImputationResult(written.frame, **written.metrics)
