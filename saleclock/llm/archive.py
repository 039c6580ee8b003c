"""Content-addressed web archive that deduplicates payloads by SHA-256 digest.

An archive has two subdirectories. `warc` holds standard WARC files, where the first response with
a given payload stores it and duplicates become revisit records. `headers` is a Parquet table of
each record's original headers and payload digest. Joining the two restores the original records
byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from saleclock.llm.warc import (
    RECORD_PARTS,
    header_field,
    read_warc,
    with_header_fields,
    write_warc,
)
from saleclock.scratch import materialize

# Below this payload size, replacing a response with a revisit record saves no space.
MIN_DEDUP_BYTES = 100
# Profile URI defined by the WARC standard for identical-payload revisit records.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_FIELD = "WARC-Payload-Digest"
_DIGEST_LABEL = "sha256:"
_METADATA_COLUMNS = ("key", "header", "http_head")


def write_archive(
    records_df: DataFrame, archive_dir: str, min_dedup_bytes: int = MIN_DEDUP_BYTES
) -> None:
    """Write records with `key`, `header`, `http_head` and `payload` columns to a new archive.

    Response payloads of at least `min_dedup_bytes` are deduplicated. The record with the lowest
    key (nulls last) stores the payload, and only once if that row is duplicated. Smaller payloads
    and other record types are stored as is. A null payload or HTTP head is treated as empty.
    Other columns are ignored, and empty input produces an empty archive.

    Map-side aggregation ensures a payload is shuffled at most once per task. To detect hash
    collisions, the write fails if payloads with the same digest differ on an independent checksum.
    """
    spark = records_df.sparkSession
    header = col("header")
    payload = col("payload")
    filled_cols = [
        coalesce(name, lit(b"")).alias(name) for name in ("http_head", "payload")
    ]
    is_response = header_field(header, "WARC-Type").eqNullSafe("response")
    hashed_df = records_df.select("key", "header", *filled_cols).withColumns(
        {
            "digest": sha2(payload, 256),
            "shared": is_response & (length(payload) >= min_dedup_bytes),
        }
    )
    hashed_df.drop("payload").write.parquet(f"{archive_dir}/headers")

    payloads_df = _deduplicate_payloads(hashed_df.where("shared")).unionByName(
        hashed_df.where("NOT shared").drop("shared")
    )
    header_with_digest = with_header_fields(header, {_DIGEST_FIELD: _digest_label()})
    revisits_df = _build_revisit_records(
        spark.read.parquet(f"{archive_dir}/headers").where("shared")
    )
    warc_df = (
        payloads_df.withColumn("header", header_with_digest)
        .select(*RECORD_PARTS)
        .union(revisits_df)
    )
    write_warc(warc_df, f"{archive_dir}/warc")


def list_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the archive's WARC records, verifying payloads and resolving revisits.

    Returns `record_id`, `record_type`, `refers_to`, and the `digest` and `payload_bytes` of the
    full payload. The read fails if a payload is corrupt or missing.
    """
    header = col("header")
    listing_df = materialize(
        _read_verified_records(spark, archive_dir).select(
            header_field(header, "WARC-Record-ID").alias("record_id"),
            header_field(header, "WARC-Type").alias("record_type"),
            header_field(header, "WARC-Refers-To").alias("refers_to"),
            "digest",
            length("payload").cast("long").alias("payload_bytes"),
        )
    )
    return _join_by_digest(
        listing_df.drop("payload_bytes"), listing_df, "payload_bytes"
    )


def restore_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Restore the exact records passed to `write_archive`. Fails on corrupt or missing payloads."""
    headers_df = spark.read.parquet(f"{archive_dir}/headers")
    restored_df = _join_by_digest(
        headers_df, _read_verified_records(spark, archive_dir), "payload"
    )
    return restored_df.select("key", *RECORD_PARTS)


def _deduplicate_payloads(records_df: DataFrame) -> DataFrame:
    checksum = xxhash64("payload")
    deduped_df = records_df.groupBy("digest").agg(
        _first_record_by_key("payload"),
        (F.min(checksum) == F.max(checksum)).alias("agree"),
    )
    digest = _value_or_raise(
        col("agree"), "Different payloads have the digest ", col("digest")
    )
    return deduped_df.select("first.*", digest.alias("digest")).drop("keyless")


def _build_revisit_records(headers_df: DataFrame) -> DataFrame:
    groups_df = headers_df.groupBy("digest").agg(
        _first_record_by_key(), count("*").alias("copies")
    )
    originals_df = materialize(
        groups_df.where("copies > 1").select("digest", "first.*")
    )
    header = col("header")
    targets_df = originals_df.select(
        "digest", header_field(header, "WARC-Record-ID").alias("target")
    )
    matched_df = headers_df.join(targets_df, "digest").select(
        "digest", "target", *_METADATA_COLUMNS
    )
    duplicates_df = matched_df.exceptAll(
        originals_df.join(targets_df, "digest").select(*matched_df.columns)
    )
    revisit_fields = {
        "WARC-Type": lit("revisit"),
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": col("target"),
        _DIGEST_FIELD: _digest_label(),
        "WARC-Block-Digest": lit(None),
        "Content-Length": length("http_head"),
    }
    return duplicates_df.select(
        with_header_fields(header, revisit_fields), "http_head", lit(b"")
    )


def _first_record_by_key(*extra_cols: str) -> Column:
    return F.min(
        struct(isnull("key").alias("keyless"), *_METADATA_COLUMNS, *extra_cols)
    ).alias("first")


def _digest_label() -> Column:
    return concat(lit(_DIGEST_LABEL), "digest")


def _read_verified_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's `header`, `digest` and verified `payload` (null for revisit records)."""
    header = col("header")
    digest = substring(header_field(header, _DIGEST_FIELD), len(_DIGEST_LABEL) + 1, 64)
    is_revisit = header_field(header, "WARC-Type") == "revisit"
    null_or_error = _value_or_raise(
        is_revisit, "A stored payload does not match its digest ", lit(None)
    )
    payload = when(sha2("payload", 256) == col("digest"), col("payload")).otherwise(
        null_or_error
    )
    warc_df = read_warc(spark, f"{archive_dir}/warc").withColumn("digest", digest)
    return warc_df.select("header", "digest", payload.alias("payload"))


def _join_by_digest(df: DataFrame, stored_df: DataFrame, column: str) -> DataFrame:
    """Join on digest to add `column` from the record that stores each row's payload.

    The join key comes from the aggregated struct rather than the grouping key. This forces both
    sides to shuffle, so adaptive query execution can split partitions skewed by a common payload.
    """
    grouped = stored_df.where(col(column).isNotNull()).groupBy("digest")
    lookup_df = grouped.agg(F.min(struct("digest", column)).alias("one")).select(
        "one.*"
    )
    required_value = _value_or_raise(
        col(column).isNotNull(), "No payload is stored for ", col(column)
    )
    return df.join(lookup_df, "digest", "left").withColumn(column, required_value)


def _value_or_raise(is_valid: Column, error_prefix: str, value: Column) -> Column:
    return when(is_valid, value).otherwise(
        raise_error(concat(lit(error_prefix), "digest"))
    )
