"""Top products of any span of days, from each day's counts.

Counts are filed by day and size class: class ``c`` of a day holds the products with 2^c to
2^(c+1) - 1 views.  A span's top products are found from the largest class down, as in the
threshold algorithm: once ``k`` products have more views than any product could have that no
class read so far holds, no other can enter.  Long tails of rarely viewed products are then
read for the few products still in question only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COUNTS_SCHEMA = "product_id string, views bigint, view_date date, size_class int"


def file_daily_counts(counts: DataFrame, table: str) -> None:
    """Write (view_date, product_id, views), one row for each pair, by day and size class.
    Days that are written again are replaced class by class, so pass whole days to a new table."""
    size_class = F.floor(F.log2(F.col("views").cast("double"))).cast("int")
    (counts.select("product_id", "views", "view_date", size_class.alias("size_class"))
     .hint("rebalance", "view_date", "size_class").sortWithinPartitions("view_date", "size_class", "product_id")
     .write.partitionBy("view_date", "size_class").parquet(table))


def largest_unread(classes: dict, lowest: int) -> int:
    """The most views a product can have in all days together without being in a class of at least ``lowest``."""
    return sum((2 << max(c for c in held if c < lowest)) - 1 for held in classes.values() if min(held) < lowest)


def top_of_days(spark: SparkSession, table: str, first_day: str, last_day: str, k: int = 10) -> tuple[DataFrame, int]:
    """((rank, product_id, views) of the ``k`` most viewed products, lowest class read whole).

    Both days belong to the span.  Ties go to the smaller product id.
    """
    span = spark.read.schema(COUNTS_SCHEMA).parquet(table).where(F.col("view_date").between(F.lit(first_day), F.lit(last_day)))
    classes: dict = {}
    for day, c in span.select("view_date", "size_class").distinct().collect():
        classes.setdefault(day, set()).add(c)
    lowest = max((c for held in classes.values() for c in held), default=0)
    while True:
        seen = span.where(F.col("size_class") >= lowest).groupBy("product_id").agg(F.sum("views").alias("views"))
        leading = [r["views"] for r in seen.orderBy(F.desc("views")).limit(k).collect()]
        unread = largest_unread(classes, lowest)
        if not unread or len(leading) == k and leading[-1] > unread:
            break
        lowest -= 1
    # A product read so far may gain as much as an unread one could have.
    least = leading[-1] - unread if len(leading) == k else 0
    possible = seen.where(F.col("views") >= least)
    rest = (span.where(F.col("size_class") < lowest).join(F.broadcast(possible.select("product_id")) if unread and possible.count() <= 10_000
                                                          else possible.select("product_id"), "product_id", "left_semi")
            .select("product_id", "views"))
    totals = possible.unionByName(rest).groupBy("product_id").agg(F.sum("views").alias("views"))
    order = Window.orderBy(F.desc("views"), "product_id")
    top = totals.orderBy(F.desc("views"), "product_id").limit(k)
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "product_id", "views"), lowest
