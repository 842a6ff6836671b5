"""Searching many strings at once in texts that cannot be parsed.

The strings make up an automaton (Aho and Corasick) that reads each text once, however many
strings there are.  Strings and texts are both dealt into blocks of bounded size, and every
block of texts meets every block of strings, so neither is sent whole to a task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRINGS_AT_ONCE = 200_000
TEXT_BYTES_AT_ONCE = 64 << 20


def rows_containing(texts: DataFrame, text: str, strings: DataFrame, string: str,
                    strings_at_once: int = STRINGS_AT_ONCE) -> DataFrame:
    """The rows of ``texts`` whose ``text`` contains one of the strings, without the text.

    NULL texts contain nothing; NULL and empty strings are contained in nothing.
    """
    wanted = strings.select(F.col(string).alias("_string")).where("_string <> ''").distinct()
    blocks = max(1, -(-wanted.count() // strings_at_once))
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(1, -(-size // TEXT_BYTES_AT_ONCE))
    kept = [c for c in texts.columns if c != text]

    def search(rows: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        from ahocorasick import Automaton

        if rows.empty or words.empty:
            return rows[kept].head(0)
        automaton = Automaton()
        for word in words["_string"]:
            automaton.add_word(word, True)
        automaton.make_automaton()
        return rows.loc[[next(automaton.iter(t), None) is not None for t in rows[text]], kept]

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = (texts.where(F.col(text).isNotNull()).withColumn("_part", F.pmod(F.xxhash64(text), F.lit(parts)).cast("int"))
            .withColumn("_block", numbers(blocks)))
    words = wanted.withColumn("_block", F.pmod(F.xxhash64("_string"), F.lit(blocks)).cast("int")).withColumn("_part", numbers(parts))
    return (rows.groupBy("_block", "_part").cogroup(words.groupBy("_block", "_part"))
            .applyInPandas(search, texts.select(*kept).schema).distinct())
