"""Change data capture (CDC) for a stream of fetched game records.

A game is fetched many times, in any order, and a newer fetch may correct or retract its result. Spark's state store
holds the latest records for each game, and a batch looks up only its own games. A streaming aggregate doesn't emit
the values it replaced, so every batch persists a snapshot of its games, and the state tracks the previous batch that
contained each game. Where the snapshots differ, the old records are emitted with ``sign`` -1 and the new ones with 1.

Duplicate and stale rows produce no changes. There is no watermark, because corrections may arrive arbitrarily late.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators.key_sets import KeySet
from matchframe.operators.versions import union_batches
from matchframe.sources.workspace import Workspace, materialize

# Each game has a default state slot, plus one for each value of a feed's ``per`` column.
_STATE_KEY = ["game_id", "slot"]
_DEFAULT_SLOT = ""


@dataclass(frozen=True)
class Feed:
    """A stream of versioned game records.

    The row with the highest ``version`` is current for each game, or for each game and ``per`` value if ``per``
    is set. ``record`` is the struct to store for that row, or null to store nothing.
    """

    rows: DataFrame
    version: Sequence[str]
    record: Column
    per: str | None = None


def aggregate_game_states(**feeds: Feed) -> DataFrame:
    """Build a streaming aggregate of each feed's latest record per game and slot, to be run in update mode.

    ``batch`` and ``last_batch`` identify the current batch and the previous one that contained the slot, by their
    start timestamps. Spark logs that timestamp, so a replayed batch keeps its identifier.
    """

    def to_state_rows(name: str, feed: Feed) -> DataFrame:
        df = feed.rows.filter(F.isnotnull("game_id"))
        versioned_record = F.struct(
            F.struct(*feed.version).alias("version"), feed.record.alias("record")
        )
        if not feed.per:
            return df.select(
                "game_id",
                F.lit(_DEFAULT_SLOT).alias("slot"),
                versioned_record.alias(name),
            )
        df = df.withColumn(
            "slot",
            F.explode(
                F.array(F.lit(_DEFAULT_SLOT), F.concat_ws(":", F.lit(name), feed.per))
            ),
        )
        return df.select(
            *_STATE_KEY,
            F.when(F.col("slot") != _DEFAULT_SLOT, versioned_record).alias(name),
        )

    state_rows = union_batches(
        {name: to_state_rows(name, feed) for name, feed in feeds.items()}, "feed"
    )
    batch_timestamps = F.sort_array(F.collect_set("batch"), asc=False)
    return (
        state_rows.withColumn("batch", F.unix_millis(F.current_timestamp()))
        .groupBy(_STATE_KEY)
        .agg(
            F.get(batch_timestamps, 0).alias("batch"),
            F.get(batch_timestamps, 1).alias("last_batch"),
            *[F.max(name)["record"].alias(name) for name in feeds],
        )
    )


def compute_game_changes(workspace: Workspace, states: DataFrame) -> DataFrame:
    """Return ``game_id``, ``sign`` and each feed's records for games changed by an :func:`aggregate_game_states` batch.

    A row holds all of a game's records before (-1) or after (1) the batch, so the feeds are already joined. A batch
    writes only its own partition of ``workspace`` and reads only earlier ones, so a replay produces the same changes.
    """
    states = materialize(states, workspace.spark)
    feed_names = [
        name
        for name in states.columns
        if name not in (*_STATE_KEY, "batch", "last_batch")
    ]
    games = states.filter(F.col("slot") == _DEFAULT_SLOT)
    current_batch, previous_batches = games.agg(
        F.max("batch"), F.collect_set("last_batch")
    ).first()
    slots = states.select(*_STATE_KEY, *feed_names)

    before = slots.limit(0)
    if previous_batches:
        reader = workspace.spark.read.schema(states.drop("last_batch").schema).option(
            "basePath", workspace.root
        )
        snapshots = reader.parquet(
            *[workspace.path(f"batch={batch}") for batch in previous_batches]
        )
        previous_keys = KeySet(
            games.select("game_id", F.col("last_batch").alias("batch")).dropna()
        )
        before = materialize(previous_keys.pick(snapshots).select(slots.columns))
    after = slots.dropna(how="all", subset=feed_names).union(
        before.join(slots, _STATE_KEY, "anti")
    )
    if current_batch is not None:
        after = workspace.save(f"batch={current_batch}", after.orderBy("game_id"))

    def collect_records(sign: int) -> Column:
        records_by_feed = {
            name: F.collect_list(F.when(F.col("sign") == sign, F.col(name)))
            for name in feed_names
        }
        return F.struct(
            *[
                F.sort_array(records).alias(name)
                for name, records in records_by_feed.items()
            ]
        )

    signed_rows = before.withColumn("sign", F.lit(-1)).unionByName(
        after.withColumn("sign", F.lit(1))
    )
    paired = signed_rows.groupBy("game_id").agg(
        collect_records(-1).alias("before"), collect_records(1).alias("after")
    )
    changes = paired.filter("before <> after").selectExpr(
        "game_id", "stack(2, -1, before, 1, after) AS (sign, records)"
    )
    return changes.select("game_id", "sign", "records.*").filter(
        sum(F.size(name) for name in feed_names) > 0
    )
