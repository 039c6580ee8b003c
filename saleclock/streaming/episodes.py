"""Incrementally maintain sale episodes from the price feed.

A late record can extend, split or merge episodes, but it cannot affect anything before the last
episode that started before it. For each game in a batch, that episode is the anchor: only records
from its start onward are sorted and reprocessed, regardless of the length of the game's history.
If there is no anchor, all records preceding the batch were at full price and can also be skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from saleclock.plans.lifecycle.episodes import aggregate_episodes
from saleclock.plans.lifecycle.records import (
    IS_VALID,
    RECORD_ORDER,
    RECORD_SCHEMA,
    classify,
    build_record_timeline,
    to_records,
)
from saleclock.scratch import caching
from saleclock.sources.incremental import UpsertTable
from saleclock.sources.warehouse import Warehouse, open_warehouse
from saleclock.streaming.follower import Follower, price_events

_EPISODE_NUMBER_COLUMN = "discount_episode_number"
_SCHEMA = (
    f"game_id string, {_EPISODE_NUMBER_COLUMN} bigint, started_at timestamp, last_record_at timestamp,"
    " ended_at timestamp, record_count bigint, max_pct int,"
    " first_deal_cents bigint, first_regular_cents bigint, first_pct int"
)
_FIRST_RECORD_COLUMNS = (
    "started_at",
    "first_deal_cents",
    "first_regular_cents",
    "first_pct",
)


class DiscountEpisodes(Follower):
    """Maintains one row per sale episode, along with the underlying valid price records."""

    name = "discount_episodes"
    feed = "game_history"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.records = price_events(warehouse, "episode_records", RECORD_SCHEMA)
        self.episodes = UpsertTable(
            warehouse.commits(self.name), _SCHEMA, ["game_id", _EPISODE_NUMBER_COLUMN]
        )

    def apply(self, batch_df, batch_id):
        if self.episodes.has_batch(batch_id):
            return
        valid_df = classify(to_records(batch_df)).where(IS_VALID)
        new_records = self.records.append_new(valid_df, batch_id)
        if self.episodes.exists() and not new_records.isEmpty():
            self._revise(new_records, batch_id)
        else:
            self.episodes.upsert(
                aggregate_episodes(build_record_timeline(new_records)), batch_id
            )

    def result(self):
        return self.episodes.read().drop(*_FIRST_RECORD_COLUMNS[1:])

    def _revise(self, new_records: DataFrame, batch_id: int) -> None:
        """Recompute each affected game's episodes from its anchor onward and delete stale ones."""
        needs_reprocessing = coalesce(
            struct(*RECORD_ORDER) >= col("anchor"), expr("observed_at >= since")
        )
        with caching() as persist:
            affected_games = persist(
                new_records.groupBy("game_id").agg(F.min("observed_at").alias("since"))
            )
            existing = persist(
                self.episodes.read(
                    lambda versions: versions.join(affected_games, "game_id")
                )
            )
            anchors = persist(_find_anchors(affected_games, existing))
            start_times = anchors.selectExpr(
                "game_id", "nvl(anchor.observed_at, since) AS observed_at"
            )
            candidates = self.records.read_from(start_times).join(anchors, "game_id")
            replay_records = persist(
                candidates.where(needs_reprocessing).drop("anchor", "since")
            )
            recomputed = persist(
                aggregate_episodes(
                    build_record_timeline(replay_records), earlier="settled"
                )
            )

            invalidated = existing.join(anchors, "game_id").where(
                f"{_EPISODE_NUMBER_COLUMN} > settled"
            )
            stale_episodes = invalidated.join(
                recomputed, self.episodes.key, "left_anti"
            )
            self.episodes.upsert(recomputed, batch_id, removed=stale_episodes)


def _find_anchors(affected_games: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return each game's first anchor record and the number of episodes before it (`settled`)."""
    first_record = struct(
        *[col(c).alias(name) for c, name in zip(_FIRST_RECORD_COLUMNS, RECORD_ORDER)]
    )
    anchors = (
        episodes.where("started_at < since")
        .groupBy("game_id")
        .agg(
            (F.max(_EPISODE_NUMBER_COLUMN) - 1).alias("settled"),
            F.max(first_record).alias("anchor"),
        )
    )
    return affected_games.join(anchors, "game_id", "left").fillna(0, "settled")


def stream_discount_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain sale episodes from the price feed, as late records extend, split or merge them."""
    return DiscountEpisodes(open_warehouse(spark, data_dir, out_dir)).catch_up()
