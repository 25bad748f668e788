"""What each message of the feed changed: the version of its ad that was current when it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot import schema
from carlot.operators import versions
from carlot.operators.running import running
from carlot.plans.batch import LATEST_ADS_SQL, latest_ads, store_for
from carlot.plans.feed import TYPED_MESSAGES_SQL, _messages
from carlot.sources import feed
from carlot.sources.tables import TableStore

SHOWN = ["date", "price", "mileage"]


def versions_on_arrival(accepted: DataFrame, stored: DataFrame, store: TableStore, ranges: int | None = None) -> DataFrame:
    """Every accepted message next to the newest version among ``stored`` and the messages before it.

    The newest version so far is carried along the messages of each ad, which may
    be spread over tasks.
    """
    version = F.struct(*versions.version_order_columns(stored)).alias("version")
    rows = accepted.select(schema.ID, F.lit(1).alias("arrived"), "msg_id", "received_at", version)
    known = stored.join(accepted.select(schema.ID).distinct(), schema.ID, "left_semi").select(
        schema.ID, F.lit(0).alias("arrived"), F.lit(None).cast("long").alias("msg_id"),
        F.lit(None).cast("timestamp").alias("received_at"), version)
    carried = running(rows.unionByName(known), store, [schema.ID], ["arrived", "msg_id"], newest={"current": "version"}, ranges=ranges)
    status = (
        F.when(F.col("current").isNull(), "new").when(F.col("version") == F.col("current"), "same")
        .when(F.col("version") > F.col("current"), "newer").otherwise("older"))
    return carried.where("arrived = 1").select(
        "msg_id", "received_at", schema.ID, *[f"version.{c}" for c in SHOWN],
        *[F.col(f"current.{c}").alias(f"current_{c}") for c in SHOWN], status.alias("status"))


def version_on_arrival(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """What every accepted message of the feed changed about its ad, as the dump and earlier messages gave it."""
    store = store_for(spark, source_dir, output_root)
    accepted = feed.accepted_versions(feed.typed_messages(_messages(spark, source_dir)), keep=["msg_id", "received_at"])
    return versions_on_arrival(store.stage(accepted, "version_on_arrival"), latest_ads(spark, source_dir)[0], store)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views ``car_ads`` and ``ad_messages``).

_COLUMNS = ", ".join(schema.AD_COLUMNS)
_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in schema.TIE_BREAK_COLUMNS)

VERSIONS_ON_ARRIVAL_SQL = f"""
WITH every AS (
  SELECT msg_id, received_at, {_COLUMNS} FROM ({TYPED_MESSAGES_SQL}) WHERE reason IS NULL
  UNION ALL SELECT NULL, NULL, {_COLUMNS} FROM ({LATEST_ADS_SQL})
), placed AS (
  SELECT *, rank() OVER (PARTITION BY unique_id ORDER BY date DESC NULLS LAST, {_TIES}) AS place FROM every
), carried AS (
  SELECT *, min(place) OVER (PARTITION BY unique_id ORDER BY msg_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM placed
)
SELECT m.msg_id, m.received_at, m.unique_id, m.date, m.price, m.mileage,
  c.date AS current_date, c.price AS current_price, c.mileage AS current_mileage,
  CASE WHEN best IS NULL THEN 'new' WHEN m.place = best THEN 'same' WHEN m.place < best THEN 'newer' ELSE 'older' END AS status
FROM carried m LEFT JOIN (SELECT DISTINCT unique_id, place, date, price, mileage FROM placed) c
  ON m.unique_id = c.unique_id AND m.best = c.place
WHERE m.msg_id IS NOT NULL
"""
