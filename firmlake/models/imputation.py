"""Impute missing or invalid legal nature and capital values for companies.

Both models use bag-of-tokens features and are fitted in a single aggregation pass. Keys ending
in 0 or 1 are held out as a test set, so every run also evaluates the model against a baseline.
"""

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col

from firmlake.operators.codes import join_code_list, count_code_occurrences
from firmlake.operators.companies import get_latest_companies
from firmlake.operators.gold import KEY
from firmlake.schemas import COMPANY_VALUES

TRAINING_COLUMNS = (*COMPANY_VALUES, "porte", "qualificacao_responsavel")

# Number of hashed token features. The regression's cost is quadratic in this number.
NATURE_FEATURES, CAPITAL_FEATURES = 4096, 1024
# Ridge penalty, expressed as the number of companies at which a token's weight is shrunk by half.
RIDGE_COMPANIES = 10


def build_nature_examples(raw_companies: DataFrame, natures: DataFrame) -> DataFrame:
    """Assign each company a split (`papel`): 'missing' for an unknown nature, else test/train."""
    code_counts = count_code_occurrences(natures, "natureza_juridica", "listed")
    companies = get_latest_companies(raw_companies, TRAINING_COLUMNS)
    return join_code_list(
        companies, code_counts, "natureza_juridica", "left"
    ).selectExpr(KEY, _dataset_split_sql("listed IS NULL"), *TRAINING_COLUMNS)


def fit_nature_model(training: DataFrame) -> PipelineModel:
    """Fit a Naive Bayes classifier on name, size class, role and the magnitude of the capital."""
    label_indexer = StringIndexer(inputCol="natureza_juridica", outputCol="label").fit(
        training
    )
    magnitude_sql = "if(capital_social > 0, floor(2 * log10(capital_social)), NULL)"
    stages = [
        *_build_feature_stages(NATURE_FEATURES, capital=magnitude_sql),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction", outputCol="code", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(training))


def predict_natures(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add `natureza_prevista` and its probability `confianca`; both are null without a model."""
    if model is None:
        predictions = examples.selectExpr("*", "NULL AS code", "NULL AS confidence")
    else:
        max_probability = array_max(vector_to_array(col("probability")))
        predictions = model.transform(examples).withColumn(
            "confidence", max_probability
        )
    return predictions.selectExpr(
        KEY,
        "papel",
        "natureza_juridica",
        "CAST(code AS INT) AS natureza_prevista",
        "CAST(confidence AS DOUBLE) AS confianca",
    )


def build_capital_examples(raw_companies: DataFrame) -> DataFrame:
    """Assign each company a split (`papel`): 'missing' for capital <= 0, else test/train."""
    companies = get_latest_companies(raw_companies, TRAINING_COLUMNS)
    return companies.selectExpr(
        KEY, _dataset_split_sql("capital_social <= 0"), *TRAINING_COLUMNS
    )


def fit_capital_model(training: DataFrame) -> PipelineModel:
    """Fit a ridge regression of log capital on name, size class, role and legal nature."""
    penalty = RIDGE_COMPANIES / training.count()
    stages = [
        *_build_feature_stages(CAPITAL_FEATURES, nature="natureza_juridica"),
        LinearRegression(solver="normal", regParam=penalty, standardization=False),
    ]
    return Pipeline(stages=stages).fit(
        training.selectExpr("*", "ln(capital_social) AS label")
    )


def predict_capital(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add `capital_estimado`, clamped to the valid capital range; null without a model."""
    if model is None:
        predictions = examples.selectExpr("*", "NULL AS amount")
    else:
        amount_sql = "least(greatest(exp(prediction), 0.01D), 1e16) AS amount"
        predictions = model.transform(examples).selectExpr("*", amount_sql)
    return predictions.selectExpr(
        KEY, "papel", "capital_social", "CAST(amount AS DOUBLE) AS capital_estimado"
    )


def _dataset_split_sql(is_missing_sql: str) -> str:
    return f"""CASE WHEN {is_missing_sql} THEN 'missing' WHEN right({KEY}, 1) IN ('0', '1') THEN 'test'
                    ELSE 'train' END AS papel"""


def _build_feature_stages(
    num_features: int, **extra_features: str
) -> list[Transformer]:
    """Build stages that hash the name's words and one token per attribute, including nulls."""
    name_sql = "coalesce(razao_social, '')"
    attributes = {
        "suffix": f"substring_index({name_sql}, ' ', -1)",
        "size": "porte",
        "role": "qualificacao_responsavel",
        **extra_features,
    }
    attribute_tokens = [
        f"concat_ws('', '{name}=', string({expr}))" for name, expr in attributes.items()
    ]
    tokens_sql = f"concat(split({name_sql}, ' '), array({', '.join(attribute_tokens)}))"
    return [
        SQLTransformer(statement=f"SELECT *, {tokens_sql} AS tokens FROM __THIS__"),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
    ]
