"""From raw documents to packed training sequences.

The stages run in this order, each on all that the one before it kept: drop texts the
quality classifier rejects, drop texts the quality rules reject, keep one text of each
group of near copies, repeat or thin out sources to their target weights, and pack the
rest into sequences.  ``run`` writes every stage's documents to the shared folder and
reads them back, so a lost executor costs one stage's tasks at most.

Null texts count as empty and fall to the rules; null ids and sources are values like
any other.  An empty table passes through all stages.  Extra columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstar.llm import discriminant, divergence, mixing, queries, simhash
from viewstar.llm.columns import keep_texts, saved

LEAST_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones, scores high enough."""
    model = queries.quality_model(docs, queries.read(spark, sf_dir, "labels"))
    return keep_texts(docs, "text", lambda texts: [s >= LEAST_QUALITY for s in discriminant.text_scores(texts, model)])


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents long enough, not repetitive, and close to a known language in make-up."""
    references, limits = divergence.language_references(docs, "text", "lang"), divergence.Limits()
    return keep_texts(docs, "text", lambda texts: [bool(divergence.judge(t, references, limits)[-1]) for t in texts])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return simhash.drop_near_copies(docs, "doc_id", "text", shingle=4, most=4)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for, at most three times."""
    return mixing.mixed_texts(docs, "doc_id", "source", "text", mixing.repeating_weights((1, 2, 3)), max_repeats=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return queries.pack_texts(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
