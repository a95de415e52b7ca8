"""Text features and id validation for the product file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.tables import read_table

# Regex for a well-formed product id.
FIVE_DIGITS = "[0-9]{5}"


def build_text_features(products: DataFrame) -> DataFrame:
    """Derive short codes, lengths and labels from each product's untrimmed string columns."""
    return products.select(
        "productid",
        F.substring("productgroupname", 2, 2).alias("group_fragment"),
        F.length("productgroupname").alias("group_length"),
        F.concat_ws("|", "productid", "instockflag").alias("product_label"),
        F.lower("productgroupcode").alias("group_code_lower"),
    )


def check_product_ids(products: DataFrame) -> DataFrame:
    """Check whether each id is five digits or blank, and whether it lacks five consecutive digits.

    Only blank ids pass both checks, so ``passes_both`` flags products with a blank id.
    """
    is_full_match = F.trim("productid").rlike(rf"\A(?:{FIVE_DIGITS})?\z")
    lacks_five_digits = ~F.col("productid").rlike(FIVE_DIGITS)
    return products.select(
        "productid",
        is_full_match.alias("whole_match"),
        lacks_five_digits.alias("lacks_five_digits"),
        (is_full_match & lacks_five_digits).alias("passes_both"),
    )


def product_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text features for every product."""
    return build_text_features(read_table(spark, data_dir, "products"))


def product_id_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five-digit format checks on every product id."""
    return check_product_ids(read_table(spark, data_dir, "products"))
