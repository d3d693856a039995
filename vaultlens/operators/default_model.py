"""A loan-default model: features from the loan and its borrower, trained with Spark ML.

Features: the loan's canonical sector, log amount and interest rate, and its borrower's
canonical segment and country and deposit position (deposit accounts and log deposits).
Nothing is derived from the loan's own default flag. Missing values get an indicator and a
neutral fill, so every loan can be scored. About one loan in five, chosen by a hash of the
loan id, is held out from training and used only to measure the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Interaction, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..functions.text import canonical_sector
from ..model import Tables
from .cleaning import distinct_loans, filter_customers
from .positions import account_positions
from .skew import skew_join

CATEGORICAL = ["sector", "segment", "country"]
NUMERIC = ["log_amount", "interest_rate", "num_deposit_accounts", "log_deposits"]
HOLDOUT_BUCKETS = 5


def is_holdout(loan_id) -> F.Column:
    """The fixed hold-out rule: a hash of the loan id falls in bucket 0 of 5."""
    c = F.col(loan_id) if isinstance(loan_id, str) else loan_id
    return F.pmod(F.xxhash64(c), F.lit(HOLDOUT_BUCKETS)) == 0


def loan_features(t: Tables) -> DataFrame:
    """One row per distinct loan: loan_id, label (NULL when unknown), hold-out flag and features."""
    loans = distinct_loans(t.loans).select(
        "loan_id",
        "customer_id",
        canonical_sector("sector").alias("sector"),
        "loan_amount",
        "interest_rate",
        "default_flag",
    )
    borrowers = filter_customers(t.customers).select("customer_id", "segment", "country")
    deposits = account_positions(t.accounts).select("customer_id", "num_deposit_accounts", "deposits")
    df = skew_join(skew_join(loans, borrowers, "customer_id", "left"), deposits, "customer_id", "left")
    cols = [
        "loan_id",
        F.when(F.col("default_flag").isin(0, 1), F.col("default_flag").cast("double")).alias("label"),
        is_holdout("loan_id").alias("holdout"),
    ]
    cols += [F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL]
    cols += [
        F.coalesce(F.log1p(F.greatest(F.col("loan_amount"), F.lit(0.0))), F.lit(0.0)).alias("log_amount"),
        F.coalesce(F.col("interest_rate"), F.lit(0.0)).alias("interest_rate"),
        F.coalesce(F.col("num_deposit_accounts"), F.lit(0)).cast("double").alias("num_deposit_accounts"),
        F.coalesce(F.log1p(F.greatest(F.col("deposits"), F.lit(0.0))), F.lit(0.0)).alias("log_deposits"),
        F.col("loan_amount").isNull().cast("double").alias("amount_missing"),
        F.col("interest_rate").isNull().cast("double").alias("rate_missing"),
    ]
    return df.select(*cols)


def _pipeline() -> Pipeline:
    """Indexed and one-hot categories, scaled numbers, and the interest rate crossed with the
    segment and the sector (defaults rise with the rate, at a different pace per segment and
    sector), into a regularised logistic regression."""
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    rate = VectorAssembler(inputCols=["interest_rate"], outputCol="rate_vector")
    crosses = [
        Interaction(inputCols=[f"{c}_oh", "rate_vector"], outputCol=f"{c}_by_rate") for c in ("segment", "sector")
    ]
    numeric = VectorAssembler(inputCols=NUMERIC + ["amount_missing", "rate_missing"], outputCol="numeric")
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True)
    features = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["numeric_scaled", "segment_by_rate", "sector_by_rate"],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=25)
    return Pipeline(stages=[indexer, encoder, rate, *crosses, numeric, scaler, features, model])


def train_default_model(t: Tables, model_path: str) -> DataFrame:
    """Fit on the labelled, non-held-out loans, save the model to ``model_path`` and return one
    row: n_train, n_test, positive_rate (defaults among test loans) and auc on the test loans.

    The labelled loans are persisted, so that fitting, testing and counting share one pass over
    the joins that make their features, and released afterwards.
    """
    labelled = loan_features(t).where(F.col("label").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _pipeline().fit(labelled.where(~F.col("holdout")))
        model.write().overwrite().save(model_path)
        test = model.transform(labelled.where(F.col("holdout")))
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(test)
        report = labelled.agg(
            F.count_if(~F.col("holdout")).alias("n_train"),
            F.count_if(F.col("holdout")).alias("n_test"),
            F.avg(F.when(F.col("holdout"), F.col("label"))).alias("positive_rate"),
        ).withColumn("auc", F.lit(float(auc)))
        return t.loans.sparkSession.createDataFrame([report.first()], report.schema)
    finally:
        labelled.unpersist()


def score_loans(t: Tables, model_path: str) -> DataFrame:
    """Every distinct loan, labelled or not, with its predicted probability of default."""
    model = PipelineModel.load(model_path)
    scored = model.transform(loan_features(t))
    return scored.select("loan_id", vector_to_array("probability")[1].alias("default_probability"))
