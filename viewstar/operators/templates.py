"""Templates of page paths: which parts of a site's paths stay and which change.

The paths form a tree of words, parted by ``/``, ``-``, ``_`` and ``.``.  It is walked from the
top, a word of all paths at a time: where paths with one template so far go on with more than
``max_words`` different words, the word is left open.  Paths that then share a template go on
together.  A path that shares its template with no other is done, so the walk ends where the
last two paths part, however long some of them are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstar.functions.urls import url_page
from viewstar.session import shared_dir

OPEN_WORD = "*"


def url_path(url: Column | str) -> Column:
    """What follows the third ``/`` of a URL without its query; NULL if there is none."""
    page = url_page(url)
    return F.when(page.rlike(r"(?s)^([^/]*/){3}"), F.regexp_replace(page, r"(?s)^([^/]*/){3}", ""))


def path_templates(events: DataFrame, max_words: int = 20) -> DataFrame:
    """(template, paths, views): every path fits exactly one template, whatever the row order.
    Views without a path have the template NULL.  (events: current_url)"""
    if max_words < 1:
        raise ValueError("a template keeps at least one word where there is one")
    shared_dir(events.sparkSession)
    counts = events.groupBy(url_path("current_url").alias("path")).agg(F.count(F.lit(1)).alias("views"))
    rows = counts.select("views", F.when(F.col("path").isNotNull(), F.lit("")).alias("template"), F.col("path").alias("rest")).checkpoint()
    done = rows.where("rest IS NULL").select("template", F.lit(0).cast("long").alias("paths"), "views")
    rows = rows.where("rest IS NOT NULL")
    while not rows.isEmpty():
        word = F.regexp_extract("rest", r"(?s)^[^/_.\-]*", 0)
        ways = rows.groupBy("template").agg(F.count(F.lit(1)).alias("_paths"), F.count_distinct(word).alias("_words"))
        after = F.expr("substring(rest, length(_word) + 1)")
        stepped = (rows.withColumn("_word", word).join(ways, "template")
                   .withColumn("_kept", F.when(F.col("_words") > max_words, F.lit(OPEN_WORD)).otherwise(F.col("_word")))
                   .withColumn("_after", after)
                   # A path alone is done; others go on behind the next separator, if they have one.
                   .withColumn("_ends", (F.col("_paths") == 1) | (F.col("_after") == ""))
                   .select("views", "_ends",
                           F.when(F.col("_paths") == 1, F.concat("template", "rest"))
                           .otherwise(F.concat("template", "_kept", F.substring("_after", 1, 1))).alias("template"),
                           F.expr("substring(_after, 2)").alias("rest")).checkpoint())
        done = done.unionByName(stepped.where("_ends").select("template", F.lit(1).cast("long").alias("paths"), "views"))
        rows = stepped.where("NOT _ends").drop("_ends")
    return done.groupBy("template").agg(F.sum("paths").alias("paths"), F.sum("views").alias("views"))
