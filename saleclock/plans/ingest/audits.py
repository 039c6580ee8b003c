"""Key uniqueness and referential integrity audits to run before joining tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from saleclock.functions import all_not_null
from saleclock.functions.documents import document_id, is_document
from saleclock.operators.components import connected_components, min_partner_per_key
from saleclock.operators.keys import audit_key, find_orphan_keys
from saleclock.operators.reshape import union_all, union_with_label
from saleclock.plans.ingest.titles import lookup_answers
from saleclock.scratch import materialize
from saleclock.sources.warehouse import read_tables

TABLE_KEYS = {
    "game_list": ["game_id"],
    "game_info": ["game_id"],
    "game_tags": ["game_id", "tag"],
    "game_history": ["game_id", "observed_at"],
}
# (child, parent) table pairs: every game id in the child should exist in the parent.
DEPENDENCIES = (
    ("game_history", "game_list"),
    ("game_history", "game_info"),
    ("game_tags", "game_info"),
    ("game_list", "game_info"),
    ("history_documents", "game_list"),
)


def find_connected_ids(links: DataFrame) -> DataFrame:
    """Group the ids in (title, game_id) links into connected components by shared title.

    Each id is linked to its title's minimum id, which avoids generating every pair of ids.
    """
    links = links.where(all_not_null("title", "game_id")).distinct()
    edges = materialize(
        links.join(min_partner_per_key(links, "title", "game_id"), "title")
    )
    components = connected_components(edges.select("game_id", "lowest"))
    # Count each title only under its minimum id to avoid double counting in the group total.
    title_counts = edges.groupBy("game_id").agg(
        expr("count_if(game_id = lowest) AS titles")
    )
    members = title_counts.join(
        components.withColumnRenamed("node", "game_id"), "game_id", "left"
    ).selectExpr("game_id", "coalesce(root, game_id) AS group_id", "titles")
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_ids"), F.sum("titles").alias("group_titles")
    )
    members_with_sizes = members.join(materialize(group_sizes), "group_id")
    return members_with_sizes.select("game_id", "group_id", "group_ids", "group_titles")


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and distinct key counts in each core table to find duplicate keys and rows."""
    tables = dict(zip(TABLE_KEYS, read_tables(spark, data_dir, *TABLE_KEYS)))
    audits = {name: audit_key(tables[name], key) for name, key in TABLE_KEYS.items()}
    return union_with_label("table_name", audits)


def orphan_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game ids that appear in a child table but not in its parent table."""
    *core_tables, documents = read_tables(
        spark, data_dir, *TABLE_KEYS, "history_documents"
    )
    tables = dict(zip(TABLE_KEYS, core_tables))
    tables["history_documents"] = documents.select(
        document_id("file_name").alias("game_id")
    )
    return find_orphan_keys(tables, DEPENDENCIES, "game_id")


def pending_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed ids with missing documents, for resuming an interrupted collection run."""
    game_list, info, history = read_tables(
        spark, data_dir, "game_list", "info_documents", "history_documents"
    )

    def get_landed_ids(documents: DataFrame) -> DataFrame:
        files = documents.where(is_document("file_name"))
        return files.select(document_id("file_name").alias("game_id"))

    tables = {
        "listed": game_list,
        "info": get_landed_ids(info),
        "history": get_landed_ids(history),
    }
    missing_ids = find_orphan_keys(
        tables, [("listed", "info"), ("listed", "history")], "game_id"
    )
    return missing_ids.selectExpr("parent_table AS kind", "game_id")


def title_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids sharing a title, now or in past lookups, as likely duplicate or re-keyed games."""
    game_list, responses = read_tables(spark, data_dir, "game_list", "lookup_responses")
    lookups = lookup_answers(responses)
    return find_connected_ids(
        union_all(df.select("title", "game_id") for df in (game_list, lookups))
    )
