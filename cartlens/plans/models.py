"""Models of abandonment and customer segments.

``abandonment_logistic_fit`` finds the exact maximum-likelihood logistic
regression by Newton's method: each iteration is one aggregation pass that
sums the gradient and Hessian over all rows on the executors, and only the
4 x 4 system is solved on the driver. The other models use Spark ML
pipelines, which train with distributed passes over the data as well.
Fitted models score through column expressions built from their
coefficients or centres, so scoring stays in generated code and ships no
model object (with its training summary) to the executors.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from cartlens.functions.calendar import utc_day
from cartlens.functions.labels import blank_to_null, channel_of, title_word
from cartlens.functions.numeric import money, pct

LOGISTIC_TERMS = ("intercept", "session_minutes", "cart_value_per_100", "items_in_cart")


def _logistic_rows(carts: DataFrame) -> DataFrame:
    return carts.where(
        F.col("abandoned").isin(0, 1)
        & F.col("session_minutes").isNotNull()
        & F.col("cart_value").isNotNull()
        & F.col("items_in_cart").isNotNull()
    ).select(
        F.col("abandoned").cast("double").alias("y"),
        F.col("session_minutes").cast("double").alias("x1"),
        (F.col("cart_value").cast("double") / 100.0).alias("x2"),
        F.col("items_in_cart").cast("double").alias("x3"),
    )


def fit_logistic(rows: DataFrame, max_iter: int = 100, tol: float = 1e-12) -> tuple[np.ndarray, int]:
    """Newton-Raphson for P(y=1) = sigmoid(b0 + b1 x1 + b2 x2 + b3 x3) over
    rows (y, x1, x2, x3). Returns the coefficients and the row count; raises
    ValueError when the rows hold one outcome only."""
    n, k = rows.agg(F.count(F.lit(1)), F.sum("y")).first()
    if not n or not k or k == n:
        raise ValueError("logistic fit needs both outcomes")
    xs = [F.lit(1.0), F.col("x1"), F.col("x2"), F.col("x3")]
    beta = np.zeros(4)
    for _ in range(max_iter):
        z = sum(float(b) * x for b, x in zip(beta, xs))
        p = 1.0 / (1.0 + F.exp(-z))
        w = p * (1.0 - p)
        resid = F.col("y") - p
        grads = [F.sum(resid * x) for x in xs]
        hess = [F.sum(w * xs[i] * xs[j]) for i in range(4) for j in range(i, 4)]
        sums = rows.agg(*grads, *hess).first()
        g = np.array(sums[:4], dtype=float)
        h = np.zeros((4, 4))
        pos = 4
        for i in range(4):
            for j in range(i, 4):
                h[i, j] = h[j, i] = sums[pos]
                pos += 1
        step = np.linalg.solve(h, g)
        beta = beta + step
        if np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(beta))):
            break
    return beta, int(n)


def abandonment_logistic_fit(carts: DataFrame) -> DataFrame:
    """Maximum-likelihood coefficients of the abandonment flag on session
    minutes, cart value per 100 and items; empty when one outcome only."""
    spark = carts.sparkSession
    schema = "term string, coefficient double, rows_used bigint"
    rows = _logistic_rows(carts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        beta, n = fit_logistic(rows)
    except ValueError:
        return spark.createDataFrame([], schema)
    finally:
        rows.unpersist()
    return spark.createDataFrame([(t, float(b), n) for t, b in zip(LOGISTIC_TERMS, beta)], schema)


# Candidate factors of abandonment and the model inputs that carry them.
FACTORS = {
    "session_minutes": ["session_minutes"],
    "device": ["device_vec"],
    "channel": ["channel_vec"],
    "cart_value": ["cart_value"],
    "items_in_cart": ["items_in_cart"],
}


def model_frame(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per cart with model inputs: numeric measures, the cleaned
    channel, and the customer's tidy device, gender and age; ``split`` is a
    stable hash split, one cart in five held out."""
    dims = customers.select(
        "customer_id",
        title_word(blank_to_null(F.col("device"))).alias("device"),
        title_word(blank_to_null(F.col("gender"))).alias("gender"),
        F.when(F.col("age").between(16, 110), F.col("age")).cast("double").alias("age"),
    )
    # Copies of one cart fall on the same side; rows without a key are told apart by customer and time.
    unit = F.coalesce(F.col("cart_id"), F.xxhash64("loaded_at", "customer_id"))
    split = F.when(F.pmod(F.xxhash64(unit), F.lit(5)) == 0, "test").otherwise("train")
    return (
        carts.join(dims, "customer_id", "left")
        .select(
            "cart_id", "customer_id", "abandoned",
            F.col("session_minutes").cast("double").alias("session_minutes"),
            F.col("cart_value").cast("double").alias("cart_value"),
            F.col("items_in_cart").cast("double").alias("items_in_cart"),
            channel_of(F.col("traffic_source")).alias("channel"),
            F.coalesce(F.col("device"), F.lit("Unknown")).alias("device"),
            F.coalesce(F.col("gender"), F.lit("Unknown")).alias("gender"),
            "age",
            split.alias("split"),
        )
    )


NUMERIC_INPUTS = ["session_minutes", "cart_value", "items_in_cart", "age"]


def _feature_stages() -> list:
    """Median imputation of the numeric inputs and one-hot encoding of the
    channel, device and gender labels."""
    return [
        Imputer(inputCols=NUMERIC_INPUTS, outputCols=[f"{c}_f" for c in NUMERIC_INPUTS], strategy="median"),
        StringIndexer(inputCols=["channel", "device", "gender"],
                      outputCols=["channel_idx", "device_idx", "gender_idx"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["channel_idx", "device_idx", "gender_idx"],
                      outputCols=["channel_vec", "device_vec", "gender_vec"], handleInvalid="keep"),
    ]


def _model_stages(inputs: list[str]) -> list:
    """Assemble and standardize the chosen inputs, then fit the logistic
    regression; the fitted regression is always the last stage."""
    cols = [f"{c}_f" if c in NUMERIC_INPUTS else c for c in inputs]
    return [
        VectorAssembler(inputCols=cols, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0),
    ]


def _pipeline(inputs: list[str]) -> Pipeline:
    return Pipeline(stages=_feature_stages() + _model_stages(inputs))


ALL_INPUTS = ["session_minutes", "cart_value", "items_in_cart", "channel_vec", "device_vec", "gender_vec", "age"]


def _labelled(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("abandoned").isin(0, 1)).withColumn("label", F.col("abandoned").cast("double"))


def _logistic_probability(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Run the feature stages of a fitted pipeline and add ``_p``, the
    probability of abandonment from the fitted logistic coefficients."""
    features = PipelineModel(model.stages[:-1]).transform(frame)
    fitted = model.stages[-1]
    x = vector_to_array(F.col("features"))
    margin = F.lit(float(fitted.intercept))
    for i, w in enumerate(fitted.coefficients.toArray()):
        margin = margin + x[i] * F.lit(float(w))
    return features.withColumn("_p", 1.0 / (1.0 + F.exp(-margin)))


def abandonment_model(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Train a logistic model of abandonment on four carts in five and score
    every cart: cart_id, customer_id, abandoned, split, abandon_probability,
    predicted (1 when the probability is at least 0.5)."""
    frame = model_frame(carts, customers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _pipeline(ALL_INPUTS).fit(_labelled(frame).where(F.col("split") == "train"))
    finally:
        frame.unpersist()
    prob = F.col("_p")
    return _logistic_probability(model, frame).select(
        "cart_id", "customer_id", "abandoned", "split",
        prob.alias("abandon_probability"), (prob >= 0.5).cast("bigint").alias("predicted"),
    )


def _deviance(model: PipelineModel, data: DataFrame) -> float:
    p = F.col("_p")
    ll = F.when(F.col("label") == 1.0, F.log(F.greatest(p, F.lit(1e-15)))).otherwise(
        F.log(F.greatest(1.0 - p, F.lit(1e-15)))
    )
    return float(_logistic_probability(model, data).agg(F.sum(ll)).first()[0]) * -2.0


def abandonment_driver_ranking(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank the candidate factors by how much worse the fitted model gets
    without them: deviance_increase is the rise in training deviance (twice
    the negative log-likelihood) when the factor's inputs are removed.

    The imputation and encodings are fitted once and their output cached;
    the full model and the one-factor-out models then fit concurrently, as
    separate Spark jobs over the cached inputs.
    """
    frame = _labelled(model_frame(carts, customers))
    prepared = Pipeline(stages=_feature_stages()).fit(frame).transform(frame).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    inputs = ["session_minutes", "cart_value", "items_in_cart", "channel_vec", "device_vec"]
    variants = [inputs] + [[c for c in inputs if c not in cols] for cols in FACTORS.values()]

    def deviance(chosen: list[str]) -> float:
        return _deviance(Pipeline(stages=_model_stages(chosen)).fit(prepared), prepared)

    try:
        with ThreadPoolExecutor(max_workers=min(4, len(variants))) as pool:
            full, *rest = pool.map(inheritable_thread_target(carts.sparkSession)(deviance), variants)
    finally:
        prepared.unpersist()
    rows = [(factor, d - full) for factor, d in zip(FACTORS, rest)]
    spark = carts.sparkSession
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame(
        [(f, d, i + 1) for i, (f, d) in enumerate(ranked)],
        "factor string, deviance_increase double, rank bigint",
    )


def customer_features(carts: DataFrame) -> DataFrame:
    """Per buying customer: recency_days, frequency (completed carts),
    monetary (completed revenue) and abandonment_pct over all carts."""
    ref_day = carts.agg(F.max(utc_day(F.col("cart_date")))).scalar()
    done = F.col("abandoned") == 0
    per = carts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.when(done, utc_day(F.col("cart_date")))).alias("_last_day"),
        F.count_if(done).alias("frequency"),
        F.sum(F.when(done, F.coalesce(F.col("cart_value"), F.lit(0)))).alias("_monetary"),
        F.count(F.lit(1)).alias("_carts"),
        F.count_if(F.col("abandoned") == 1).alias("_abandoned"),
    )
    return per.where(F.col("frequency") > 0).select(
        "customer_id",
        F.datediff(ref_day, F.col("_last_day")).cast("bigint").alias("recency_days"),
        "frequency",
        money(F.col("_monetary")).alias("monetary"),
        pct(F.col("_abandoned"), F.col("_carts")).alias("abandonment_pct"),
    )


def customer_segments(carts: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster buying customers by recency, frequency, value and abandonment
    with k-means (iterated until the centres stop moving) on standardized,
    log-scaled measures: customer_id, segment and the four measures."""
    feats = customer_features(carts)
    scaled = feats.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        (F.signum(F.col("monetary")) * F.log1p(F.abs(F.col("monetary")))).alias("_m"),
        F.coalesce(F.col("abandonment_pct"), F.lit(0.0)).alias("_a"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m", "_a"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=200, tol=1e-9),
    ])
    try:
        model = pipe.fit(scaled)
    finally:
        scaled.unpersist()
    x = vector_to_array(F.col("features"))
    # Squared distance to each fitted centre; the segment is the nearest
    # one, ties going to the lower index as in k-means prediction.
    dist = [
        sum(((x[i] - F.lit(float(c))) ** 2 for i, c in enumerate(centre)), F.lit(0.0))
        for centre in model.stages[-1].clusterCenters()
    ]
    nearest = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(s).alias("s")) for s, d in enumerate(dist)]))
    return PipelineModel(model.stages[:-1]).transform(scaled).select(
        "customer_id", nearest["s"].cast("int").alias("segment"),
        "recency_days", "frequency", "monetary", "abandonment_pct",
    )
