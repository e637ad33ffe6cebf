"""Evaluate the models on held-out companies and unlabeled cities."""

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from firmlake.jobs import models
from firmlake.models import cities, imputation
from firmlake.plans.inputs import LandedTables
from firmlake.plans.inputs_sql import CLEANED_CTES
from firmlake.sources.tables import read_table
from tests.support import assert_same_rows, run_duckdb, write_table

sizes = pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])


def get_values_by_split(
    data_dir: str, label_column: str, missing_condition: str
) -> dict[str, dict]:
    split_expr = f"""CASE WHEN {missing_condition} THEN 'missing' WHEN cnpj_basico[-1] IN ('0', '1') THEN 'test'
                    ELSE 'train' END"""
    splits = defaultdict(dict)
    _, rows = run_duckdb(
        data_dir,
        f"{CLEANED_CTES} SELECT {split_expr}, cnpj_basico, {label_column} FROM latest",
    )
    for split, key, label in rows:
        splits[split][key] = label
    return splits


def get_legal_natures_by_split(data_dir: str) -> dict[str, dict]:
    missing_condition = "NOT EXISTS (FROM natures WHERE codigo = natureza_juridica)"
    return get_values_by_split(data_dir, "natureza_juridica", missing_condition)


def get_capital_by_split(data_dir: str) -> dict[str, dict]:
    return get_values_by_split(data_dir, "capital_social", "capital_social <= 0")


def assert_predictions_match_splits(predictions, splits) -> None:
    expected = [
        (key, split, label)
        for split in ("missing", "test")
        for key, label in splits[split].items()
    ]
    assert_same_rows([row[:3] for row in predictions], expected)


@sizes
def test_legal_nature_model_beats_majority_class_baseline(
    spark, data_root, tmp_path, size
):
    landed = LandedTables(spark, str(data_root / size))
    splits = get_legal_natures_by_split(data_root / size)
    inputs = landed.raw("raw_companies"), landed.codes("natures")
    imputed = models.impute_natures(*inputs, str(tmp_path))
    rows = imputed.predictions.collect()
    assert_predictions_match_splits(rows, splits)
    held_out = [row for row in rows if row.papel == "test"]
    accuracy = statistics.fmean(
        row.natureza_juridica == row.natureza_prevista for row in held_out
    )
    majority_class = statistics.mode(splits["train"].values())
    baseline = statistics.fmean(
        code == majority_class for code in splits["test"].values()
    )
    assert accuracy >= baseline + 0.1
    assert (imputed.score, imputed.baseline) == pytest.approx((accuracy, baseline))

    saved_model = PipelineModel.load(str(tmp_path / "model"))
    inference_df = imputation.build_nature_examples(*inputs).filter("papel != 'train'")
    assert_same_rows(imputation.predict_natures(saved_model, inference_df), rows)


@sizes
def test_capital_model_beats_mean_baseline(spark, data_root, tmp_path, size):
    splits = get_capital_by_split(data_root / size)
    raw_df = LandedTables(spark, str(data_root / size)).raw("raw_companies")
    imputed = models.impute_capital(raw_df, str(tmp_path))
    rows = imputed.predictions.collect()
    assert_predictions_match_splits(rows, splits)
    y_true, y_pred = np.log(
        [(float(row[2]), row[3]) for row in rows if row.papel == "test"]
    ).T
    mean = statistics.fmean(map(math.log, splits["train"].values()))
    rmse, baseline = (
        np.sqrt(np.mean((y_true - estimate) ** 2)) for estimate in (y_pred, mean)
    )
    assert rmse <= 0.9 * baseline
    assert (imputed.score, imputed.baseline) == pytest.approx((rmse, baseline))

    saved_model = PipelineModel.load(str(tmp_path / "model"))
    inference_df = imputation.build_capital_examples(raw_df).filter("papel != 'train'")
    assert_same_rows(imputation.predict_capital(saved_model, inference_df), rows)


def test_rare_city_profiles_form_separate_clusters(spark):
    df = spark.range(1, 2000).selectExpr(
        "int(id) AS cod_municipio", "int(100000 * least(id, 6)) AS cnae_fiscal"
    )
    assert cities.cluster_cities(df).cities.select("grupo").distinct().count() == 6
