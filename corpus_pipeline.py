"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
result is materialized to Parquet, so losing an executor recomputes at most part of one stage. All
stages except the last preserve the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from saleclock.llm.jaccard import drop_near_duplicates
from saleclock.llm.jobs import pack_for_training, plan_training_mix, read_corpus_table
from saleclock.llm.mixing import repeat_documents
from saleclock.llm.quality import filter_by_quality
from saleclock.llm.suffix_dedup import strip_repeated_passages
from saleclock.llm.tasks import materialize_and_clean_shuffle


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group and drop duplicate rows."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte passages and drop documents with no words left.

    If the `n_chars` column is present, it is recomputed from the remaining text.
    """
    stripped_df = strip_repeated_passages(docs)
    if "n_chars" not in stripped_df.columns:
        return stripped_df
    return stripped_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Copies keep the same ID."""
    return repeat_documents(docs, plan_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every copy into sequences, returning one row of token IDs per segment."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
