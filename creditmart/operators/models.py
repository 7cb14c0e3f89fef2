"""Default models on customer features, and how well single features separate bad from good loans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.sources.workspace import scratch_folder

#: Weight of the squared coefficients of standardised features in the loss of a default model.
PENALTY = 0.005


def default_probability(rows: DataFrame, features: Sequence[str], fitted: Column, penalty: float = PENALTY) -> DataFrame:
    """Fit a logistic regression of ``label`` to the ``fitted`` rows and apply it to all rows.

    Adds ``fitted`` and ``probability``, that of label 1. A NULL feature counts as its mean over the
    fitted rows. Features are standardised over them, and those without two different values are left
    out. The loss is the mean log loss plus ``penalty`` times the sum of squared coefficients. If all
    fitted labels are alike, every probability equals that label; without fitted rows it is NULL.

    ``rows`` is read several times, so it should be a stored table. The driver sees one row of means
    and the coefficients.
    """
    marked = rows.withColumn("fitted", fitted)
    measures = [f(F.col(name).cast("double")).alias(f"{kind}{k}") for k, name in enumerate(features) for kind, f in (("mean", F.avg), ("low", F.min), ("high", F.max))]
    found = marked.where("fitted").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.avg("label").alias("share"), *measures).first()
    means = {name: found[f"mean{k}"] for k, name in enumerate(features) if found[f"low{k}"] != found[f"high{k}"]}
    if found.least == found.most or not means:
        return marked.withColumn("probability", F.lit(found.share).cast("double"))
    filled = {name: F.coalesce(F.col(name).cast("double"), F.lit(mean)) for name, mean in means.items()}
    vectors = VectorAssembler(inputCols=[f"_{name}" for name in means], outputCol="_features")
    regression = LogisticRegression(featuresCol="_features", labelCol="label", regParam=2 * penalty, standardization=True, tol=1e-10, maxIter=1000)
    known = marked.where("fitted").select(F.col("label").cast("double").alias("label"), *(value.alias(f"_{name}") for name, value in filled.items()))
    model = regression.fit(vectors.transform(known).select("_features", "label"))
    odds = F.lit(float(model.intercept))
    for value, weight in zip(filled.values(), model.coefficients.toArray(), strict=True):
        odds += value * float(weight)
    return marked.withColumn("probability", 1 / (1 + F.exp(-odds)))


def separation(values: DataFrame) -> DataFrame:
    """How well a number tells label 1 from label 0, for each ``feature``.

    ``values`` has ``feature``, ``value`` and ``label``; NULL values are ignored. ``auc`` is the share
    of pairs of one row of each label in which the row with label 1 has the greater value, equal ones
    counting half. It is NULL without such a pair.

    Rows are reduced to counts per value. Their running totals are worked out range by range, so no
    task holds all values of a feature. The counts are stored in the checkpoint folder.
    """
    spark = values.sparkSession
    path = scratch_folder(spark, "separation")
    counts = (
        values.where("value is not null")
        .groupBy("feature", "value")
        .agg(F.count(F.when(F.col("label") == 1, 1)).alias("bad"), F.count(F.when(F.col("label") == 0, 1)).alias("good"))
    )
    counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)
    before = lambda window: F.coalesce(F.sum("good").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = counts.groupBy("feature", "part").agg(F.sum("good").alias("good"))
    parts = parts.select("feature", "part", before(Window.partitionBy("feature").orderBy("part")).alias("lower"))
    inner = before(Window.partitionBy("feature", "part").orderBy("value"))
    beaten = F.col("bad").cast("double") * (F.col("lower") + F.col("below") + F.col("good") / 2)
    return (
        counts.withColumn("below", inner)
        .join(parts, ["feature", "part"])
        .groupBy("feature")
        .agg(F.sum(F.col("bad") + F.col("good")).alias("labels"), F.sum("bad").alias("positives"), F.sum(beaten).alias("beaten"))
        .withColumn("auc", F.try_divide("beaten", F.col("positives").cast("double") * (F.col("labels") - F.col("positives"))))
        .drop("beaten")
    )


def stacked(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, value, label) of several columns, for ``separation``."""
    pairs = [F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in features]
    return rows.select("label", F.inline(F.array(*pairs)))


def feature_relevance(parts: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """``separation`` of the named features of several tables of labels; one row for each of them."""
    names = [name for _, features in parts for name in features]
    values = stacked(*parts[0])
    for rows, features in parts[1:]:
        values = values.unionByName(stacked(rows, features))
    every = values.sparkSession.range(1).select(F.explode(F.array(*[F.lit(name) for name in names])).alias("feature"))
    zero = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("labels", "positives")]
    return every.join(separation(values), "feature", "left").select("feature", *zero, "auc")


def model_gain(rows: DataFrame, models: dict[str, Sequence[str]], fitted: Column) -> DataFrame:
    """Quality of several default models on the rows they were fitted to and on the later ones.

    One row per model and period (``fitted`` or ``later``): ``labels``, ``positives``, ``brier`` (mean
    squared error of the probability) and ``auc``. ``rows`` should be a stored table.
    """
    frames = [default_probability(rows, features, fitted).select(F.lit(name).alias("model"), "fitted", "label", "probability") for name, features in models.items()]
    scored = frames[0]
    for frame in frames[1:]:
        scored = scored.unionByName(frame)
    path = scratch_folder(rows.sparkSession, "model-gain")
    period = F.when(F.col("fitted"), "fitted").otherwise("later")
    scored.select("model", period.alias("period"), "label", "probability").write.parquet(path)
    scored = rows.sparkSession.read.parquet(path)
    cases = [F.struct(F.lit(name).alias("model"), F.lit(period).alias("period")) for name in models for period in ("fitted", "later")]
    every = scored.sparkSession.range(1).select(F.inline(F.array(*cases)))
    errors = scored.groupBy("model", "period").agg(
        F.count("*").alias("labels"), F.sum("label").alias("positives"), F.avg(F.pow(F.col("probability") - F.col("label"), F.lit(2))).alias("brier")
    )
    ranks = separation(scored.select(F.concat_ws("/", "model", "period").alias("feature"), F.round("probability", 6).alias("value"), "label"))
    found = every.join(errors, ["model", "period"], "left").withColumn("feature", F.concat_ws("/", "model", "period"))
    zero = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("labels", "positives")]
    return found.join(ranks.select("feature", "auc"), "feature", "left").select("model", "period", *zero, "brier", "auc")
