"""Bank-campaign features: cleaning, category codes, feature lists and shifting.

Categorical fields get ordinal codes learned on the training calls: the
position of a value among the field's distinct training values in
code-point order; an unseen value gets the field's number of training values.
The codes form a lookup table (one row per field and training value), written
once, and every field is coded by a left join with its part of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import to_double_or_default
from tessera.operators.loading import first_reason, with_status
from tessera.operators.ranking import global_position
from tessera.sources.schemas import CAMPAIGN_FIELDS
from tessera.sources.tables import materialize

CATEGORICAL = ["job", "marital", "education", "in_default", "housing", "loan", "contact",
               "month", "day_of_week", "poutcome", "y"]
FEATURES = CAMPAIGN_FIELDS[:-1]  # the twenty fields before the label, in file order
LABEL = "y"
TRAIN, TEST = "train", "test"


def check_calls(raw: DataFrame) -> DataFrame:
    """Calls with double quotes removed from every text field (null becomes '').

    Tagged for loading: a call is good when its label is exactly yes or no.
    """
    cleaned = raw.select("call_id", "source_file", *[
        F.translate(F.coalesce(F.col(c), F.lit("")), '"', "").alias(c) for c in CAMPAIGN_FIELDS])
    return with_status(cleaned, first_reason([(F.col(LABEL).isin("yes", "no"), "label not yes or no")]))


def check_call_lines(lines: DataFrame) -> DataFrame:
    """Lines of the campaign's text files as calls, tagged for loading; header lines are dropped.

    ``lines`` has line_id, file_name and value.  Quotes and line ends are
    removed before a line is split at every semicolon, and a call has all
    fields and a label of yes or no.  Its source file is the file's name
    without folder and ending.
    """
    pieces = F.split(F.translate("value", '"\r\n', ""), ";", -1)
    header = F.array(*[F.lit(c) for c in CAMPAIGN_FIELDS])
    source = F.regexp_replace(F.element_at(F.split("file_name", "/", -1), -1), r"\.csv\z", "")
    rows = lines.select(F.col("line_id").alias("call_id"), source.alias("source_file"), pieces.alias("pieces"), "value").where(F.col("pieces") != header)
    tagged = with_status(rows, first_reason([
        (F.size("pieces") == len(CAMPAIGN_FIELDS), "wrong number of fields"),
        (F.element_at("pieces", -1).isin("yes", "no"), "label not yes or no")]))
    return tagged.select("call_id", "source_file", *[F.get("pieces", F.lit(i)).alias(c) for i, c in enumerate(CAMPAIGN_FIELDS)],
                         "value", "reason", "status")


def conversion_rates(calls: DataFrame) -> DataFrame:
    """column, value, n_calls, n_yes and yes_share for every value of the categorical fields but the label."""
    pairs = calls.select(LABEL, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORICAL if c != LABEL])).alias("kv"))
    counts = pairs.groupBy("kv.column", "kv.value").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(F.col(LABEL) == "yes").alias("n_yes"))
    return counts.withColumn("yes_share", F.col("n_yes") / F.col("n_calls"))


def category_values(train: DataFrame, columns=CATEGORICAL) -> DataFrame:
    """column and value: each categorical field's distinct training values, in one pass."""
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("kv"))
    return stacked.select("kv.column", "kv.value").distinct()


def category_cardinalities(values: DataFrame) -> DataFrame:
    """column and n_values, its number of distinct training values."""
    return values.groupBy("column").agg(F.count(F.lit(1)).alias("n_values"))


def category_codes(values: DataFrame) -> DataFrame:
    """column, value, code: code-point rank of each training value within its field.

    All values are numbered in one distributed order, and a field's codes count
    from its first value, so no task sorts a whole field.
    """
    ranked = global_position(values, [F.col("column").asc(), F.col("value").asc()], rank_col="position")
    firsts = ranked.groupBy("column").agg(F.min("position").alias("first"))  # one row per field
    codes = ranked.join(F.broadcast(firsts), "column").select(
        "column", "value", (F.col("position") - F.col("first")).cast("int").alias("code"))
    return materialize(codes, "category-codes")


def _unseen_codes(codes: DataFrame) -> dict[str, int]:
    """The code of unseen values, the number of training values, by field."""
    return {r.column: r.n for r in codes.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}


def encode_categories(calls: DataFrame, codes: DataFrame, columns=CATEGORICAL) -> DataFrame:
    """Replace each categorical field of ``calls`` by its code (an int); other columns stay."""
    unseen, coded = _unseen_codes(codes), calls
    for c in columns:
        own = codes.where(F.col("column") == c).select(F.col("value").alias(c), F.col("code").alias("_code"))
        coded = (coded.join(own, c, "left")
                 .withColumn(c, F.coalesce("_code", F.lit(unseen.get(c, 0))).cast("int")).drop("_code"))
    return coded.select(*calls.columns)


def call_codes(calls: DataFrame, codes: DataFrame, columns=CATEGORICAL) -> DataFrame:
    """call_id, column, value, code: one row per call and categorical field."""
    unseen = _unseen_codes(codes)
    long = calls.select("call_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), F.lit(unseen.get(c, 0)).cast("int").alias("unseen"))
        for c in columns])).alias("kv")).select("call_id", "kv.*")
    return (long.join(codes, ["column", "value"], "left")
            .select("call_id", "column", "value", F.coalesce("code", "unseen").alias("code")))


def to_points(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """call_id, source_file, label (code of y) and the twenty features in file order.

    Number fields are parsed after trimming; text that does not parse is 0.0.
    """
    encoded = encode_categories(calls, codes)
    features = [F.col(c).cast("double") if c in CATEGORICAL else to_double_or_default(c)
                for c in FEATURES]
    return encoded.select("call_id", "source_file", F.col(LABEL).cast("double").alias("label"),
                          F.array(*features).alias("features"))


def feature_minimums(points: DataFrame, dims: int = len(FEATURES)) -> list[float]:
    """Element-wise minimum of the feature lists: one aggregate, one row."""
    row = points.agg(*[F.min(F.col("features")[j]).alias(f"m{j}") for j in range(dims)]).collect()[0]
    return [row[f"m{j}"] for j in range(dims)]


def shift_features(points: DataFrame, minimums: list[float]) -> DataFrame:
    """Subtract the (training) minimum at each position; no scaling."""
    mins = F.array(*[F.lit(float(m) if m is not None else 0.0) for m in minimums])
    return points.withColumn("features", F.zip_with("features", mins, lambda x, m: x - m))
