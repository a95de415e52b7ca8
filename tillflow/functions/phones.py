"""Phone number validation, shared by DataFrame code and SQL."""

from pyspark.sql import Column, SparkSession

# Ten ASCII digits starting with 0, optionally surrounded by spaces and control characters.
VALID_PHONE_PATTERN = r"\A[\x00-\x20]*+0[0-9]{9}[\x00-\x20]*+\z"


def valid_phone(number: Column) -> Column:
    """Check whether a string is a ten-digit national phone number; null for null input."""
    return number.rlike(VALID_PHONE_PATTERN)


def register_valid_phone(spark: SparkSession) -> None:
    """Register ``valid_phone`` as a temporary SQL function. Spark inlines it into the plan."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION valid_phone(number STRING) RETURNS BOOLEAN "
        f"RETURN number RLIKE r'{VALID_PHONE_PATTERN}'"
    )
