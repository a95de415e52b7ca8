"""Customer phone number validation and RFM segmentation."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.numbers import is_finite
from tillflow.functions.phones import register_valid_phone, valid_phone
from tillflow.functions.times import REPORTING_TIME, utc_day
from tillflow.operators.layout import materialize
from tillflow.sources.tables import read_table

GUEST_ID = 0

_RFM_COLUMNS = ("order_count", "spend", "idle_days")


def validate_phones(phones: DataFrame) -> DataFrame:
    """Validate each phone number with both the column expression and the SQL function."""
    spark = phones.sparkSession
    register_valid_phone(spark)
    return spark.sql(
        "SELECT *, valid_phone(phone_number) AS is_valid_sql FROM {phones}",
        phones=phones.withColumn("is_valid", valid_phone(F.col("phone_number"))),
    )


def summarize_phone_quality(orders: DataFrame, phones: DataFrame) -> DataFrame:
    """Count registered customers per state: in total, with a phone number and with a valid one."""
    customers = orders.where(F.col("customerid") != GUEST_ID).select(
        "state", "customerid"
    )
    has_valid = F.bool_or(valid_phone(F.col("phone_number"))).alias("has_valid")
    return (
        customers.distinct()
        .join(phones.groupBy("customerid").agg(has_valid), "customerid", "left")
        .groupBy("state")
        .agg(
            F.count("*").alias("customer_count"),
            F.count("has_valid").alias("with_phone"),
            F.count_if("has_valid").alias("with_valid_phone"),
        )
        .withColumn("valid_share", F.col("with_valid_phone") / F.col("customer_count"))
    )


def compute_rfm_features(orders: DataFrame, run_time: datetime) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) features for each registered customer.

    Orders are deduplicated, keeping the highest positive price for each.
    """
    price = F.col("totalprice")
    idle_days = F.datediff(utc_day(F.lit(run_time)), utc_day(F.max("orderdate")))
    return (
        orders.where((F.col("customerid") != GUEST_ID) & F.col("orderdate").isNotNull())
        .groupBy("customerid", "orderid")
        .agg(
            F.max(F.when(is_finite(price) & (price > 0), price).otherwise(0)).alias(
                "value"
            ),
            F.max("orderdate").alias("orderdate"),
        )
        .groupBy("customerid")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("value").alias("spend"),
            F.greatest(idle_days, F.lit(0)).alias("idle_days"),
        )
    )


def with_segments(rfm_df: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Add a ``segment`` to `compute_rfm_features` output using k-means on standardised logs."""
    rfm_df = materialize(rfm_df)
    features = _standardise_features(rfm_df)
    if features is None:
        return rfm_df.withColumn("segment", F.lit(0))
    features_df = rfm_df.withColumn("features", array_to_vector(features))
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def _standardise_features(rfm_df: DataFrame) -> Column | None:
    """Return z-scores of the non-constant log features, or None if all are constant."""
    log_cols = [F.log1p(name) for name in _RFM_COLUMNS]
    stats = rfm_df.agg(
        *(F.struct(F.mean(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in log_cols)
    ).first()
    scaled = [
        (x - mean) / stddev
        for x, (mean, stddev, varies) in zip(log_cols, stats)
        if varies
    ]
    return F.array(*scaled) if scaled else None


def phone_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each phone number is valid."""
    return validate_phones(read_table(spark, data_dir, "customer_phones"))


def phone_quality_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of customers with a valid phone number per state."""
    orders = read_table(spark, data_dir, "shop_orders")
    return summarize_phone_quality(
        orders, read_table(spark, data_dir, "customer_phones")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered customer's RFM features, clustered into five segments."""
    return with_segments(
        compute_rfm_features(read_table(spark, data_dir, "shop_orders"), REPORTING_TIME)
    )
