"""Jobs that run the corpus operators on a directory of tables with production settings.

The directory contains `documents.parquet` (doc_id, text, source), `embeddings.parquet` (vec_id,
embedding) and `pages.parquet` (page_id, url, html). Each job reports on every row, replacing large
content with checksums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
)

from saleclock.llm import archive, mixing, quality, warc
from saleclock.llm.columns import text_or_empty
from saleclock.llm.jaccard import near_duplicate_groups
from saleclock.llm.license_model import UNKNOWN
from saleclock.llm.licenses import scan_licenses, train_license_model
from saleclock.llm.packing import pack_documents
from saleclock.llm.sharding import assign_shards, rendezvous_shard
from saleclock.llm.suffix_dedup import remove_repeats
from saleclock.llm.token_files import read_token_files, write_token_files
from saleclock.llm.vector_dedup import find_near_duplicate_vectors
from saleclock.scratch import materialize, new_scratch_path

__all__ = [
    "document_shards",
    "embedding_duplicates",
    "license_report",
    "near_duplicates",
    "packed_sequences",
    "page_archive",
    "quality_verdicts",
    "repeated_passages",
    "source_mix",
    "token_stream",
]

TOKENIZER = "word_bpe_49k.json"
# End-of-document token ids for token files and packed sequences.
FILE_END_ID, SEQUENCE_END_ID = 1, 0
# Weights assigned round-robin to sources, and the size of the mix relative to the corpus.
SOURCE_WEIGHTS, MIX_SCALE = (5, 2, 1), 1.5


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.9
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity, keeping the first of each group."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license notices and the family of its first confirmed notice."""
    docs = read_corpus_table(spark, data_dir, "documents")
    first_confirmed = get(F.filter("notices", lambda notice: notice["confirmed"]), 0)
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id",
        coalesce(first_confirmed["family"], lit(UNKNOWN)).alias("license"),
        first_confirmed["probability"].alias("probability"),
        "n_paragraphs",
        "families",
        "notices",
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute the copies of each document needed for the training mix to match source weights."""
    return plan_training_mix(read_corpus_table(spark, data_dir, "documents"), seed)


def token_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str = TOKENIZER,
) -> DataFrame:
    """Write the corpus as Simple-8b token files, then read them back and list the documents."""
    output_path = out_dir or new_scratch_path(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, output_path, tokenizer, FILE_END_ID)
    stored_docs = read_token_files(spark, output_path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, the rules it fails, and whether it is kept."""
    base_rule_names = lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess_quality(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 200
) -> DataFrame:
    """Remove all repeated passages and report how much was removed from each document."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), window
    )
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def page_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files with deduplicated payloads, then list the stored records."""
    output_path = out_dir or new_scratch_path(spark)
    archive.write_archive(
        warc.build_page_records(read_corpus_table(spark, data_dir, "pages")),
        output_path,
    )
    return archive.list_archive(spark, output_path).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        col("digest").alias("payload_digest"),
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Report the position of each document chunk in the packed 2,048-token training sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_for_training(docs, tokenizer).drop("ids")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Report each document's shard and slot, and its shard if one more shard were added."""
    content = text_or_empty().cast("binary")
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    tiebreakers = ["text_crc32", "size"]
    assignments = assign_shards(
        materialize(digests), "doc_id", [1] * shards, ties=tiebreakers
    )
    return assignments.withColumn(
        "grown_shard", rendezvous_shard("doc_id", [1] * (shards + 1))
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def plan_training_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(sizes, weights, MIX_SCALE, seed=seed)


def pack_for_training(docs: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs, tokenizer, SEQUENCE_END_ID).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )
