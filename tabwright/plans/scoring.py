"""Scoring jobs: load a saved model, check and fill requests, score requests and raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import scoring
from tabwright.plans.housing import CATEGORY, ENCODED, KEY, MODEL_FEATURES, read_table
from tabwright.session import fresh_dir

REQUEST_KEY = "request_id"
FORM_NAMES = [r.name for r in scoring.FORM_FIELDS]
MODEL_POSITIONS = 9


def load_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """The latest saved model's parameter table, checked to hold positions 0 to 8 once each."""
    model = scoring.latest_model(read_table(spark, folder, "saved_models"))
    rows = scoring.validate_parameter_table(model, MODEL_POSITIONS)
    schema = ("model_id bigint, position int, feature string, mean double, std double, coef double, "
              "intercept double, lower double, upper double")
    cols = ["model_id", "position", "feature", "mean", "std", "coef", "intercept", "lower", "upper"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def fill_request_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Every request row with its missing fields set to the form's defaults."""
    requests = read_table(spark, folder, "score_requests")
    return scoring.fill_defaults(requests).select(REQUEST_KEY, "received_at", *FORM_NAMES)


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every received request checked against the form's limits and dictionary, before defaults."""
    requests = read_table(spark, folder, "score_requests")
    codes = read_table(spark, folder, "proximity_codes")
    models = read_table(spark, folder, "saved_models")
    checked = scoring.validation_columns(requests, codes, models.select("model_id"))
    return checked.select(REQUEST_KEY, "received_at", "is_valid", "failed_fields")


def _score(spark: SparkSession, folder: str, cap: bool) -> DataFrame:
    return scoring.score_requests(
        read_table(spark, folder, "score_requests"),
        read_table(spark, folder, "saved_models"),
        read_table(spark, folder, "proximity_codes"),
        cap=cap,
    )


def run_score_job(spark: SparkSession, requests_path: str, models_path: str, codes_path: str,
                  output_dir: str, cap: bool = False) -> str:
    """Score a request table in one write, split by validity into two tables.

    Valid rows land in ``output_dir/requests/is_valid=true`` (the scored table) and invalid ones in
    ``output_dir/requests/is_valid=false`` (the quarantine); see ``scored_path`` and
    ``quarantine_path``.
    """
    scored = scoring.score_requests(
        spark.read.parquet(requests_path), spark.read.parquet(models_path), spark.read.parquet(codes_path), cap=cap
    )
    scored.write.partitionBy("is_valid").parquet(f"{output_dir}/requests")
    return output_dir


def scored_path(output_dir: str) -> str:
    return f"{output_dir}/requests/is_valid=true"


def quarantine_path(output_dir: str) -> str:
    return f"{output_dir}/requests/is_valid=false"


def read_scored(spark: SparkSession, output_dir: str) -> DataFrame:
    """The scored and the quarantined requests of a score job, with ``is_valid`` restored."""
    cols = [REQUEST_KEY, "model_id", "failed_fields", "prediction", "display"]
    out = None
    for path, valid in ((scored_path(output_dir), True), (quarantine_path(output_dir), False)):
        try:
            part = spark.read.parquet(path).select(*cols).withColumn("is_valid", F.lit(valid))
        except Exception as err:  # no request fell on this side
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                continue
            raise
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "request_id bigint, model_id bigint, is_valid boolean, failed_fields string, "
                                         "prediction double, display string")
    return out.select(REQUEST_KEY, "model_id", "is_valid", "failed_fields", "prediction", "display")


def score_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score all pricing requests with their saved models; writes scored and quarantined requests."""
    out = fresh_dir(spark, "score_request_batch")
    run_score_job(spark, f"{folder}/score_requests.parquet", f"{folder}/saved_models.parquet",
                  f"{folder}/proximity_codes.parquet", out)
    return read_scored(spark, out)


def score_requests_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Score requests with each feature first clamped to the model's saved fences."""
    return _score(spark, folder, cap=True)


def request_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests failing each check after defaults, every check listed."""
    return scoring.failure_counts(_score(spark, folder, cap=False), FORM_NAMES + ["model_id"], REQUEST_KEY)


def score_block_groups_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record scored with the latest saved model, values as stored (no fill or capping).

    The latest model is checked to hold its nine positions and then applied as literals.
    """
    raw = read_table(spark, folder, "block_groups")
    codes = read_table(spark, folder, "proximity_codes").select(
        F.col("label").alias("__label"), F.col("code").cast("double").alias(ENCODED))
    params = scoring.validate_parameter_table(
        scoring.latest_model(read_table(spark, folder, "saved_models")), MODEL_POSITIONS)
    encoded = raw.join(codes, F.col(CATEGORY) == F.col("__label"), "left")
    pred = scoring.literal_score(params)
    return encoded.select(KEY, "loaded_at", pred.alias("prediction"))


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables as views under their names).

_NUMERIC_RULES = [r for r in scoring.FORM_FIELDS if r.low is not None]


def _failed_fields_sql(prefix: str = "") -> str:
    checks = []
    for r in _NUMERIC_RULES:
        c = f"{prefix}{r.name}"
        checks.append(f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) OR NOT (CAST({c} AS DOUBLE) "
                      f"BETWEEN {float(r.low)} AND {float(r.high)}) THEN '{r.name}' END")
    checks.append("CASE WHEN c.label IS NULL THEN 'ocean_proximity' END")
    checks.append("CASE WHEN m.model_id IS NULL THEN 'model_id' END")
    return "concat_ws(',', " + ", ".join(checks) + ")"


_DEFAULTS_SQL = ", ".join(
    f"coalesce({r.name}, {repr(r.default)}) AS {r.name}" for r in scoring.FORM_FIELDS
)

FILLED_REQUESTS_SQL = f"SELECT request_id, received_at, {_DEFAULTS_SQL} FROM score_requests"

VALIDATED_REQUESTS_SQL = f"""
SELECT q.request_id, q.received_at, {_failed_fields_sql('q.')} = '' AS is_valid, {_failed_fields_sql('q.')} AS failed_fields
FROM score_requests q
LEFT JOIN proximity_codes c ON q.ocean_proximity = c.label
LEFT JOIN (SELECT DISTINCT model_id FROM saved_models) m ON q.model_id = m.model_id"""


def _scored_requests_sql(cap: bool) -> str:
    value = ("CASE s.feature " + " ".join(f"WHEN '{r.name}' THEN CAST(v.{r.name} AS DOUBLE)" for r in _NUMERIC_RULES)
             + " WHEN 'ocean_proximity_encoded' THEN v.code END")
    if cap:
        value = (f"CASE WHEN s.lower IS NOT NULL AND s.upper IS NOT NULL THEN least(greatest({value}, s.lower), s.upper) "
                 f"ELSE {value} END")
    return f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id, received_at),
f AS (SELECT request_id, model_id, {_DEFAULTS_SQL} FROM r),
v AS (
  SELECT f.*, CAST(c.code AS DOUBLE) AS code, {_failed_fields_sql('f.')} AS failed_fields
  FROM f LEFT JOIN proximity_codes c ON f.ocean_proximity = c.label
  LEFT JOIN (SELECT DISTINCT model_id FROM saved_models) m ON f.model_id = m.model_id),
s AS (SELECT DISTINCT model_id, position, feature, mean, std, coef, intercept, lower, upper FROM saved_models),
p AS (
  SELECT v.request_id, max(s.intercept) + sum(s.coef * (({value}) - s.mean) / s.std) AS prediction
  FROM v JOIN s ON s.model_id = v.model_id WHERE v.failed_fields = '' GROUP BY v.request_id)
SELECT v.request_id, v.model_id, v.failed_fields = '' AS is_valid, v.failed_fields, p.prediction,
       CASE WHEN p.prediction IS NOT NULL THEN '$' || format('{{:,.0f}}', p.prediction) END AS display
FROM v LEFT JOIN p USING (request_id)"""


SCORED_REQUESTS_SQL = _scored_requests_sql(cap=False)
CAPPED_SCORED_REQUESTS_SQL = _scored_requests_sql(cap=True)

REQUEST_FAILURE_COUNTS_SQL = f"""
WITH s AS ({SCORED_REQUESTS_SQL}),
f AS (SELECT unnest(string_split(failed_fields, ',')) AS field FROM s WHERE failed_fields <> ''),
n AS (SELECT field, count(*) AS failures FROM f GROUP BY field),
names AS (SELECT * FROM (VALUES {", ".join(f"('{name}', {i})" for i, name in enumerate(FORM_NAMES + ['model_id']))})
          t(field, ord))
SELECT names.field, coalesce(n.failures, 0) AS failures FROM names LEFT JOIN n USING (field) ORDER BY names.ord"""

LATEST_SAVED_MODEL_SQL = """
WITH latest AS (SELECT model_id FROM saved_models GROUP BY model_id ORDER BY max(saved_at) DESC, model_id DESC LIMIT 1)
SELECT DISTINCT s.model_id, s.position, s.feature, s.mean, s.std, s.coef, s.intercept, s.lower, s.upper
FROM saved_models s JOIN latest USING (model_id) ORDER BY s.position"""

BLOCK_GROUPS_SCORED_WITH_LATEST_MODEL_SQL = f"""
WITH m AS ({LATEST_SAVED_MODEL_SQL}),
b AS (SELECT row_number() OVER () AS rid, b.*, CAST(c.code AS DOUBLE) AS ocean_proximity_encoded
      FROM block_groups b LEFT JOIN proximity_codes c ON b.ocean_proximity = c.label),
t AS (
  SELECT b.rid, max(m.intercept) + sum(m.coef * ((CASE m.feature
      {" ".join(f"WHEN '{c}' THEN CASE WHEN isnan(CAST(b.{c} AS DOUBLE)) THEN NULL ELSE CAST(b.{c} AS DOUBLE) END"
                for c in MODEL_FEATURES)} END) - m.mean) / m.std) AS prediction,
      count(*) FILTER (WHERE (CASE m.feature {" ".join(f"WHEN '{c}' THEN CAST(b.{c} AS DOUBLE)" for c in MODEL_FEATURES)}
      END) IS NULL OR isnan(CASE m.feature {" ".join(f"WHEN '{c}' THEN CAST(b.{c} AS DOUBLE)" for c in MODEL_FEATURES)}
      END)) AS missing
  FROM b, m GROUP BY b.rid)
SELECT b.block_id, b.loaded_at, CASE WHEN t.missing = 0 THEN t.prediction END AS prediction
FROM b JOIN t USING (rid)"""
