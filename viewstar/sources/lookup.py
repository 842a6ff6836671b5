"""The country lookup: which countries own a top-level domain.

The source file has two columns under the header ``country, tld``; TLD values
keep a leading space and a dot (`` .fr``) and names
are quoted when they hold commas.  A domain may belong to several countries,
and a country may own several domains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstar.session import table_path

LOOKUP_FILE_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("tld", T.StringType()),
])


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup file (CSV, header ``country, tld``) as (country, tld)."""
    return (spark.read.schema(LOOKUP_FILE_SCHEMA)
            .option("header", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", "false")
            .option("encoding", "UTF-8")
            .csv(path))


def read_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``tld_countries`` table of a tables folder, as (country, tld)."""
    return spark.read.parquet(table_path(tables_dir, "tld_countries")).select("country", "tld")


def tld_lookup(raw: DataFrame) -> DataFrame:
    """(domain, country), one row per distinct pair.

    ``domain`` is the text after the last ``.`` of the TLD entry with white
    space removed (`` .xy`` -> ``xy``); names are kept as given.
    """
    domain = F.regexp_replace(F.substring_index(F.col("tld"), ".", -1), r"\s+", "")
    return (raw.select(domain.alias("domain"), F.col("country"))
            .where(F.col("domain").isNotNull() & F.col("country").isNotNull())
            .distinct())
