"""The chance that a running query fails soon.

Every load sample of a run is a moment at which one could have asked. What was known then - the load of
the last minutes, against the same query's load before - is learned against what came next: whether the
run ended with an error within the horizon. Nothing later than the moment enters its figures. This is a
discrete-time hazard model, fitted as a logistic regression with Spark MLlib.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON_SECONDS = 300
#: What counts as now, and as before, in seconds back from a moment.
RECENT_SECONDS, BEFORE_SECONDS = 90, 1800
#: Length of the ranges in which a run's samples are ordered on their own.
RANGE_SECONDS = 43_200

_LOADS = ("heap", "gc", "failed_tasks", "lag", "trigger")
FEATURES = [f"{load}_{part}" for load in _LOADS for part in ("now", "rise")]
KEYS = ["query_id", "run_id"]


def _timeline(samples: DataFrame, reports: DataFrame) -> DataFrame:
    """Samples and progress reports of all runs with their load figures; ``moment`` tells samples."""
    size = lambda c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
    loads = samples.dropDuplicates(["sample_id"]).select(
        *KEYS, "ts", F.lit(True).alias("moment"), F.try_divide("heap_used_bytes", "heap_max_bytes").alias("heap"),
        size("gc_ms").alias("gc"), size("failed_tasks").alias("failed_tasks"), size("source_lag_rows").alias("lag"))
    triggers = reports.select(*KEYS, "ts", size("trigger_ms").alias("trigger")).distinct()
    return loads.unionByName(triggers, allowMissingColumns=True)


def moments(samples: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per load sample: query_id, run_id, ts and ``FEATURES``, from what was known at ``ts``.

    Figures missing from the last minutes, or from before, count as no rise. A run is cut into ranges of
    time, and each range gets a copy of the rows shortly before it, so a long run is no single task.
    """
    at = F.unix_seconds("ts")
    own = F.floor(at / RANGE_SECONDS)
    ranges = F.array_distinct(F.array(own, F.floor((at + BEFORE_SECONDS) / RANGE_SECONDS)))
    spread = _timeline(samples, reports).withColumn("_at", at).withColumn("_range", F.explode(ranges))
    in_order = Window.partitionBy(*KEYS, "_range").orderBy("_at")
    recent = in_order.rangeBetween(-RECENT_SECONDS, 0)
    before = in_order.rangeBetween(-BEFORE_SECONDS, -RECENT_SECONDS - 1)
    figures: list[Column] = []
    for load in _LOADS:
        now, then = F.avg(load).over(recent), F.avg(load).over(before)
        figures += [F.coalesce(now, then, F.lit(0.0)).alias(f"{load}_now"), F.coalesce(now - then, F.lit(0.0)).alias(f"{load}_rise")]
    return spread.select(*KEYS, "ts", "moment", (own == F.col("_range")).alias("_own"), *figures).where("moment AND _own").select(
        *KEYS, "ts", *FEATURES)


def with_outcomes(moments: DataFrame, query_events: DataFrame, horizon: int = HORIZON_SECONDS) -> DataFrame:
    """The moments whose next ``horizon`` seconds are known, with ``failed``: 1.0 if the run ended with an
    error in that time, else 0.0."""
    ended = F.col("kind") == "query_terminated"
    runs = query_events.groupBy(*KEYS).agg(
        F.max(F.when(ended, F.struct("seq", F.col("ts").alias("end"), F.col("error").isNotNull().alias("error")))).alias("_e"))
    newest = query_events.agg(F.max("ts")).first()[0]
    left = F.unix_seconds("_e.end") - F.unix_seconds("ts")
    known = F.col("_e").isNotNull() | (F.unix_seconds(F.lit(newest)) - F.unix_seconds("ts") > horizon)
    failed = F.coalesce(F.col("_e.error") & (left <= horizon), F.lit(False))
    return moments.join(runs, KEYS, "left").where(known).withColumn("failed", failed.cast("double")).drop("_e")


def fit(training: DataFrame, reg_param: float = 0.001):
    """A standardised logistic regression of ``failed`` on ``FEATURES``, failures and others weighing as
    often as they occur, so that its probabilities are real ones."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True),
        LogisticRegression(featuresCol="_features", labelCol="failed", regParam=reg_param, probabilityCol="_chance",
                           rawPredictionCol="_odds", predictionCol="_guess"),
    ]).fit(training)


def failure_probability(model, moments: DataFrame) -> DataFrame:
    """``moments`` with ``failure_probability`` from a fitted model."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(moments).withColumn("failure_probability", vector_to_array("_chance")[1])
    return scored.drop("_raw", "_features", "_chance", "_odds", "_guess")


def query_failure_risk(query_events: DataFrame, reports: DataFrame, samples: DataFrame, horizon: int = HORIZON_SECONDS) -> DataFrame:
    """query_id, run_id, ts, failure_probability and ``FEATURES`` of every run that has started and not
    ended: the chance to fail within ``horizon`` seconds of its newest sample, at ``ts``.

    A run without samples gets the share of all moments that a failure followed. If no failure, or
    nothing else, is known yet, every run gets that share."""
    events = query_events.dropDuplicates(["query_id", "seq"])
    known = moments(samples, reports).persist()
    training = with_outcomes(known, events, horizon).persist()
    share = training.agg(F.avg("failed")).first()[0] or 0.0
    newest = known.groupBy(*KEYS).agg(F.max(F.struct("ts", *FEATURES)).alias("_m")).select(*KEYS, "_m.*")
    scored = (
        failure_probability(fit(training), newest) if 0 < share < 1 else newest.withColumn("failure_probability", F.lit(share)))
    last = events.where(F.col("kind").isin("query_started", "query_terminated")).groupBy("query_id").agg(
        F.max_by(F.struct("run_id", "kind"), "seq").alias("_l"))
    running = last.where(F.col("_l.kind") == "query_started").select("query_id", "_l.run_id")
    result = running.join(scored, KEYS, "left").select(
        *KEYS, "ts", F.coalesce("failure_probability", F.lit(share)).alias("failure_probability"), *FEATURES)
    known.unpersist()
    training.unpersist()
    return result
