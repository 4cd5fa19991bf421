"""CSV sources and sinks.

``read_csv`` / ``write_csv`` wrap Spark's CSV reader and writer (a folder of part files with a header).

Raw deliveries are handled as text lines ``(file_name, line_no, line)``: either the given lines
table, or text files read with ``read_text_lines``. ``parse_delimited_lines`` splits and checks each
line with built-in string functions (quote-aware split, regular expressions, ``try_cast``), so the
parsing is a projection that runs inside codegen; invalid lines become a quarantine table with the
reason instead of being dropped silently or failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.operators.partitioning import spread
from tabwright.session import fresh_dir

# Split on commas that are outside double quotes.
QUOTE_AWARE_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_TEXT = r"^[+-]?[0-9]+$"


@dataclass(frozen=True)
class CsvField:
    name: str
    kind: str  # "decimal" (double), "whole" (int) or "text"

    @property
    def spark_type(self) -> str:
        return {"decimal": "double", "whole": "int", "text": "string"}[self.kind]


# The raw housing delivery layout, in file order.
HOUSING_CSV_FIELDS = (
    CsvField("longitude", "decimal"),
    CsvField("latitude", "decimal"),
    CsvField("housing_median_age", "whole"),
    CsvField("total_rooms", "whole"),
    CsvField("total_bedrooms", "whole"),
    CsvField("population", "whole"),
    CsvField("households", "whole"),
    CsvField("median_income", "decimal"),
    CsvField("median_house_value", "whole"),
    CsvField("ocean_proximity", "text"),
)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with a header; a declared schema avoids the extra inference pass."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a folder of CSV part files with a header line; NULL becomes an empty field.

    With ``replace`` an earlier output at the same path is replaced; otherwise an existing path is
    an error, so nothing is removed by accident. Doubles are written in their shortest exact form,
    so reading back with the same schema gives the same values.
    """
    df.write.mode("overwrite" if replace else "errorifexists").option("header", True).csv(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line)`` with 1-based line numbers, large files by several tasks.

    The lines are written once with their place in the part of a file that a task read; a part's first
    line follows those of all earlier parts. Lines end with a line feed, which a carriage return may
    precede. An empty file has no lines.
    """
    meta = {c: F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_name", "file_size", "file_block_start")}
    folder = fresh_dir(spark, "lines")
    spark.read.text(path, lineSep="\n").select("value", *meta.values(), F.monotonically_increasing_id().alias("at")).write.parquet(folder)
    lines = spark.read.parquet(folder)
    part = ["file_path", "file_block_start"]
    parts = lines.groupBy(*part).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.sum(F.octet_length("value") + 1).alias("bytes"), F.max("file_size").alias("size")
    )
    file = Window.partitionBy("file_path")
    earlier = F.coalesce(F.sum("n").over(file.orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Reading drops a byte-order mark; the file then is two or three bytes longer than its lines.
    marked = (F.max("size").over(file) - F.sum("bytes").over(file)).isin(2, 3)
    parts = parts.select(*part, (1 + earlier - F.col("first")).alias("shift"), marked.alias("marked"))
    number = (F.col("at") + F.col("shift")).cast("int")
    line = F.regexp_replace("value", r"\r$", "")
    return lines.join(parts, part).select(
        "file_name", number.alias("line_no"), F.when((number == 1) & F.col("marked"), F.concat(F.lit("\ufeff"), line)).otherwise(line).alias("line")
    )


def _unquote(field):
    """A field in double quotes loses them (a doubled quote inside stands for one quote)."""
    return F.when(
        F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) >= 2),
        F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def split_fields(line):
    """Fields of a delimited line, unquoted; commas inside double quotes do not split.

    Lines without a quote take the plain split; only quoted lines pay for the quote-aware pattern.
    """
    parts = F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(F.split(line, QUOTE_AWARE_COMMA, -1))
    return F.transform(parts, _unquote)


def parse_delimited_lines(lines: DataFrame, fields=HOUSING_CSV_FIELDS) -> DataFrame:
    """Split and check every data line (line 1 of each file is the header and is skipped).

    Adds ``reason``: ``empty`` (no characters), ``field_count`` (not exactly ``len(fields)`` fields),
    ``bad_number`` (a numeric field that is not empty, ``NaN`` or a number of its kind), else NULL.
    Every line also gets one typed column per field (meaningful where ``reason`` is NULL); empty
    fields are NULL and ``NaN`` stays NaN.

    The line is split once into an array of unquoted fields; the checks and conversions read its
    elements in one generated projection. ``quarantine`` and ``valid_rows`` select rows without a
    filter on ``reason``, so the optimizer has no predicate to copy below the parse.
    """
    data = spread(lines.where(F.col("line_no") != 1)).select(
        "file_name", "line_no", "line", split_fields(F.col("line")).alias("__f"))
    checks = []
    typed = []
    for i, f in enumerate(fields):
        raw = F.get(F.col("__f"), i)
        if f.kind == "text":
            value = F.when(raw != "", raw)
        elif f.kind == "decimal":
            checks.append((raw == "") | (raw == "NaN") | raw.rlike(DECIMAL_TEXT))
            value = F.when(raw == "NaN", F.lit(float("nan"))).when(raw != "", raw.try_cast("double"))
        else:
            converted = raw.try_cast("int")
            checks.append((raw == "") | (raw.rlike(WHOLE_TEXT) & converted.isNotNull()))
            value = F.when(raw != "", converted)
        typed.append((f, value))
    numbers_ok = F.lit(True)
    for ok in checks:
        numbers_ok = numbers_ok & ok
    reason = (
        F.when(F.length("line") == 0, F.lit("empty"))
        .when(F.size("__f") != len(fields), F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    return data.select("file_name", "line_no", "line", reason.alias("reason"),
                       *[value.cast(f.spark_type).alias(f.name) for f, value in typed])


def _rows_where(parsed: DataFrame, keep, columns: list[str]) -> DataFrame:
    """Rows of ``parsed`` where ``keep`` holds, picked by a generator instead of a filter."""
    row = F.struct(*[F.col(c) for c in columns])
    empty = F.slice(F.array(row), 1, 0)  # an empty array of the same element type
    return parsed.select(F.explode(F.when(keep, F.array(row)).otherwise(empty)).alias("__r")).select("__r.*")


def quarantine(parsed: DataFrame) -> DataFrame:
    """The lines that cannot become rows: ``(file_name, line_no, reason)``."""
    return _rows_where(parsed, F.col("reason").isNotNull(), ["file_name", "line_no", "reason"])


def valid_rows(parsed: DataFrame, fields=HOUSING_CSV_FIELDS) -> DataFrame:
    """The typed rows of the valid data lines, in field order."""
    return _rows_where(parsed, F.col("reason").isNull(), [f.name for f in fields])
