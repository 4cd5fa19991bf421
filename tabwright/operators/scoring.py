"""Scoring new rows with saved linear models: defaults, validation, encoding, prediction, display.

A model is its parameter table: one row per feature position with the scaler's mean and deviation,
the coefficient, the intercept and optional capping fences. Models are turned into one row each, with
a struct of parameters per feature, and joined to the rows to score by ``model_id``; Spark broadcasts
that side if its measured size allows it. The prediction itself is plain arithmetic on columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.columns import dollars


@dataclass(frozen=True)
class FieldRule:
    name: str
    default: object
    low: float | None = None
    high: float | None = None


# The pricing form's fields in model order, with their defaults and inclusive limits.
# ocean_proximity has no numeric limits; it must be a label of the code dictionary.
FORM_FIELDS = (
    FieldRule("longitude", -118.24, -125.0, -113.0),
    FieldRule("latitude", 37.77, 32.5, 42.0),
    FieldRule("housing_median_age", 29, 1, 52),
    FieldRule("total_rooms", 2635, 100, 40000),
    FieldRule("total_bedrooms", 537, 10, 6500),
    FieldRule("population", 1425, 100, 36000),
    FieldRule("households", 499, 50, 6000),
    FieldRule("median_income", 3.87, 0.5, 15.0001),
    FieldRule("ocean_proximity", "<1H OCEAN"),
)
# A saved model's features, by position: the numeric fields, then the label's code.
MODEL_FEATURES = [r.name for r in FORM_FIELDS if r.low is not None] + ["ocean_proximity_encoded"]


def dollars_column(name: str) -> Column:
    """The display string of a numeric column: ``$`` and whole dollars with thousands separators."""
    return dollars(F.col(name))


def fill_defaults(df: DataFrame, rules=FORM_FIELDS) -> DataFrame:
    """Give each NULL field its default, keeping the field's type; present values are untouched."""
    return df.withColumns({
        r.name: F.coalesce(F.col(r.name), F.lit(r.default).cast(df.schema[r.name].dataType)) for r in rules
    })


def _field_fails(df: DataFrame, rule: FieldRule, valid_label: Column | None) -> Column:
    c = F.col(rule.name)
    if rule.low is None:
        return c.isNull() | ~F.coalesce(valid_label, F.lit(False))
    value = c.cast("double")
    missing = c.isNull()
    if isinstance(df.schema[rule.name].dataType, (T.FloatType, T.DoubleType)):
        missing = missing | F.isnan(c)
    return missing | ~value.between(F.lit(float(rule.low)), F.lit(float(rule.high)))


def validation_columns(df: DataFrame, codes: DataFrame, model_ids: DataFrame | None,
                       rules=FORM_FIELDS, label_field: str = "ocean_proximity",
                       model_field: str = "model_id") -> DataFrame:
    """Add ``failed_fields`` (failing names in field order, then ``model_id``) and ``is_valid``.

    A field fails when it is missing (NULL or NaN) or outside its inclusive limits; the label fails
    unless it equals a dictionary label exactly; ``model_id`` fails when no saved model has it.
    ``codes`` is ``(label, code)``; the matched code is kept as ``<label_field>_code``.
    """
    lookup = codes.select(F.col("label").alias("__label"), F.col("code").cast("double").alias("__code"))
    out = df.join(lookup, F.col(label_field) == F.col("__label"), "left")
    out = out.withColumn(f"{label_field}_code", F.col("__code"))
    valid_label = F.col("__label").isNotNull()
    names = [F.when(_field_fails(df, r, valid_label), F.lit(r.name)) for r in rules]
    if model_ids is not None:
        ids = model_ids.select(F.col(model_field).alias("__model")).distinct()
        out = out.join(ids, F.col(model_field) == F.col("__model"), "left")
        names.append(F.when(F.col("__model").isNull(), F.lit(model_field)))
        out = out.withColumn("failed_fields", F.concat_ws(",", *names)).drop("__model")
    else:
        out = out.withColumn("failed_fields", F.concat_ws(",", *names))
    return out.withColumn("is_valid", F.col("failed_fields") == F.lit("")).drop("__label", "__code")


def first_arrivals(df: DataFrame, key: str, arrival: str) -> DataFrame:
    """The earliest-arriving row of each key (a partial aggregate, so repeated keys combine map-side)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(key).agg(F.min_by(row, F.col(arrival)).alias("__first")).select("__first.*")


def model_parameters(saved: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """One row per saved model: ``model_id``, ``intercept`` and one struct of parameters per feature.

    A model must hold every position and every feature exactly once. One that does not fails the whole
    job, also when no row asks for it: such a table was not written completely.
    """
    own = F.struct(*(F.col(c).cast("double").alias(c) for c in ("mean", "std", "coef", "lower", "upper")))
    named = [F.first(F.when(F.col("feature") == f, own), ignorenulls=True).alias(f"p_{f}") for f in features]
    models = saved.groupBy("model_id").agg(
        F.first("intercept").alias("intercept"), *named,
        F.sort_array(F.collect_list(F.col("position").cast("int"))).alias("positions"),
    )
    whole = F.col("positions") == F.array(*map(F.lit, range(len(features))))
    for f in features:
        whole = whole & F.col(f"p_{f}").isNotNull()
    message = F.concat(F.lit("saved model "), F.col("model_id"), F.lit(" has repeated or missing positions or features"))
    checked = F.when(whole, F.col("intercept")).otherwise(F.raise_error(message).cast("double"))
    return models.withColumn("intercept", checked).drop("positions")


def latest_model(saved: DataFrame) -> DataFrame:
    """The parameter rows of the model with the latest ``saved_at``."""
    latest = saved.groupBy("model_id").agg(F.max("saved_at").alias("t")).orderBy(
        F.col("t").desc(), F.col("model_id").desc()).limit(1).select("model_id")
    return saved.join(F.broadcast(latest), "model_id")


def linear_score(features: list[str] = MODEL_FEATURES, cap: bool = False) -> Column:
    """``intercept + sum(coef * (x - mean) / std)`` of a row that is joined to its ``model_parameters``.

    ``x`` is the row's column of the feature's name. A zero deviation gives a zero term; a missing value
    gives NULL. With ``cap`` each value is first clamped to the feature's fences where both are present.
    """
    score = F.col("intercept")
    for f in features:
        x, p = F.col(f).cast("double"), F.col(f"p_{f}")
        x = F.when(~F.isnan(x), x)
        if cap:
            bounded = p["lower"].isNotNull() & p["upper"].isNotNull()
            x = F.when(bounded & (x < p["lower"]), p["lower"]).when(bounded & (x > p["upper"]), p["upper"]).otherwise(x)
        score = score + F.when(p["std"] == 0, F.when(x.isNotNull(), F.lit(0.0))).otherwise(p["coef"] * (x - p["mean"]) / p["std"])
    return score


def score_requests(
    requests: DataFrame,
    saved: DataFrame,
    codes: DataFrame,
    cap: bool = False,
    rules=FORM_FIELDS,
    key: str = "request_id",
    dedupe: bool = True,
    arrival: str = "received_at",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Score requests: one row per distinct ``key``; defaults, validation, encoding, prediction, display.

    Returns ``(request_id, model_id, is_valid, failed_fields, prediction, display)``; invalid rows get
    a NULL prediction and display. Of several copies of a key the first to arrive is scored; a
    stream that already drops later copies within its watermark passes ``dedupe=False``. ``keep`` names
    fields to return as well, as they are after defaults.
    """
    label = rules[-1].name
    features = [r.name for r in rules[:-1]] + [f"{label}_encoded"]
    params = model_parameters(saved, features)
    names = [r.name for r in rules]
    requests = requests.select(key, arrival, "model_id", *names)
    if dedupe:
        requests = first_arrivals(requests, key, arrival)
    filled = fill_defaults(requests, rules)
    checked = validation_columns(filled, codes, saved.select("model_id"), rules)
    scored = checked.withColumn(f"{label}_encoded", F.col(f"{label}_code")).join(params, "model_id", "left")
    pred = F.when(F.col("is_valid"), linear_score(features, cap))
    return scored.select(
        key, "model_id", "is_valid", "failed_fields", pred.alias("prediction"),
        dollars(pred).alias("display"), *keep,
    )


def failure_counts(scored: DataFrame, fields: list[str], key: str = "request_id") -> DataFrame:
    """Distinct keys failing each field; every listed field appears, with 0 when it never fails."""
    failed = (
        scored.where(F.col("failed_fields") != "")
        .select(key, F.explode(F.split(F.col("failed_fields"), ",")).alias("field"))
        .groupBy("field")
        .agg(F.countDistinct(key).alias("failures"))
    )
    names = scored.sparkSession.createDataFrame([(f, i) for i, f in enumerate(fields)], "field string, ord int")
    return (
        names.join(failed, "field", "left")
        .select("field", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


def literal_score(params: list) -> Column:
    """``intercept + sum(coef * (x - mean) / std)`` with a collected model's parameters as literals.

    ``x`` is the column named by each parameter row's feature; NaN counts as missing and gives NULL.
    """
    if not params:
        return F.lit(None).cast("double")
    pred = F.lit(float(params[0]["intercept"]))
    for p in params:
        x = F.col(p["feature"]).cast("double")
        x = F.when(~F.isnan(x), x)
        std = p["std"]
        z = F.when(x.isNotNull(), F.lit(0.0)) if not std else (x - F.lit(float(p["mean"]))) / F.lit(float(std))
        pred = pred + F.lit(float(p["coef"])) * z
    return pred


def validate_parameter_table(model: DataFrame, positions: int = 9) -> list:
    """Collect a model's parameter rows (at most one more than expected) and check positions 0..n-1 once each."""
    rows = model.orderBy("position").limit(positions + 1).collect()
    seen = [r["position"] for r in rows]
    if sorted(seen) != list(range(positions)):
        raise ValueError(f"saved model must hold positions 0..{positions - 1} exactly once, found {seen}")
    return rows


def validate_domain(df: DataFrame, codes: DataFrame, model_ids: DataFrame | None = None, rules=FORM_FIELDS
                    ) -> DataFrame:
    """Inclusive range and dictionary checks; adds ``failed_fields`` and ``is_valid``."""
    return validation_columns(df, codes, model_ids, rules)


def score_linear(df: DataFrame, params: list, out: str = "prediction") -> DataFrame:
    """Add ``intercept + sum(coef * (x - mean) / std)`` from a collected parameter table."""
    return df.withColumn(out, literal_score(params))
