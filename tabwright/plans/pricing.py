"""From raw records to priced requests: train, save, load again, and score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import scoring
from tabwright.operators.cleaning import cleaning_state_from_table, encode_with_codes
from tabwright.plans.housing import CATEGORY, ENCODED, MODEL_FEATURES, read_table
from tabwright.plans.model import run_train_job
from tabwright.session import fresh_dir
from tabwright.sources.models import load_cleaning_state, load_model


def price_requests(requests: DataFrame, codes: DataFrame, model_path: str) -> DataFrame:
    """Price requests with a model saved by the training job, which alone decides on label codes.

    Of several copies of a request the first to arrive counts. The prediction is NULL for an invalid
    request and for a label that training never saw.
    """
    spark = requests.sparkSession
    params = scoring.validate_parameter_table(load_model(spark, model_path), len(MODEL_FEATURES))
    state = cleaning_state_from_table(load_cleaning_state(spark, model_path))
    filled = scoring.fill_defaults(scoring.first_arrivals(requests, "request_id", "received_at"))
    checked = scoring.validation_columns(filled, codes, None)
    encoded = encode_with_codes(checked, CATEGORY, state.codes.table, ENCODED)
    prediction = F.when(F.col("is_valid"), scoring.literal_score(params))
    return encoded.select("request_id", "is_valid", "failed_fields", prediction.alias("prediction"))


def run_pricing_job(spark: SparkSession, folder: str, output_dir: str) -> str:
    """Train on a folder's block groups and price its requests.

    Writes ``model``, ``priced`` (by validity) under ``output_dir``; the rows of ``is_valid=false`` are
    the quarantine.
    """
    run_train_job(spark, folder, f"{output_dir}/model")
    priced = price_requests(read_table(spark, folder, "score_requests"), read_table(spark, folder, "proximity_codes"), f"{output_dir}/model")
    priced.write.partitionBy("is_valid").parquet(f"{output_dir}/priced")
    return output_dir


def train_and_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every request priced by a model trained, saved and loaded in the same run."""
    path = run_pricing_job(spark, folder, fresh_dir(spark, "train_and_score_requests"))
    schema = "request_id bigint, failed_fields string, prediction double, is_valid boolean"
    return spark.read.schema(schema).parquet(f"{path}/priced").select("request_id", "is_valid", "failed_fields", "prediction")
