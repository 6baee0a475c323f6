"""User events: where the user lived, sessions, and the way from signup to purchase.

An event belongs to the buyer whose id is ``u`` and the event's user number in ten digits.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import timeline
from keyloom.plans.tables import location_stays
from keyloom.sources.tables import read_table

STEPS = ("signup", "view", "click", "purchase")


def buyer_key(user: str = "user_id") -> Column:
    """The buyer's text id for an event's user number."""
    number = F.col(user).cast("string")
    return F.concat(F.lit("u"), F.when(F.length(number) < 10, F.lpad(number, 10, "0")).otherwise(number))


def locations_as_of(events: DataFrame, buyers: DataFrame, default: str = "UNKNOWN") -> DataFrame:
    """Every event with its user's location at that time."""
    keyed = events.select("event_id", "ts", "user_id", "event_type", buyer_key().alias("buyer"))
    history = buyers.select(F.col("user_id").alias("buyer"), "location", "recorded_at")
    return timeline.as_of_join(keyed, history, "buyer", "ts", "recorded_at", "location", default).drop("buyer")


def event_locations_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every user event with the location where the user lived at the time, or ``UNKNOWN``."""
    return locations_as_of(read_table(spark, folder, "events"), read_table(spark, folder, "buyers"))


EVENT_LOCATIONS_AS_OF_SQL = """
WITH history AS (SELECT user_id AS buyer, recorded_at, max(location) AS location FROM buyers GROUP BY 1, 2)
SELECT event_id, ts, e.user_id, event_type, coalesce(h.location, 'UNKNOWN') AS location
FROM events e ASOF LEFT JOIN history h ON 'u' || lpad(CAST(e.user_id AS VARCHAR), 10, '0') = h.buyer AND e.ts >= h.recorded_at
"""


def user_sessions(spark: SparkSession, folder: str, gap_hours: float = 4.0) -> DataFrame:
    """Each user's events grouped into sessions that ``gap_hours`` of quiet or more separate."""
    return timeline.sessions(read_table(spark, folder, "events"), "user_id", "ts", timedelta(hours=gap_hours))


USER_SESSIONS_SQL = """
WITH marked AS (
  SELECT user_id, ts, coalesce(ts - lag(ts) OVER w >= INTERVAL 4 HOURS, true) AS starts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (
  SELECT user_id, ts, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_events FROM numbered GROUP BY user_id, session
"""


def signup_to_purchase_funnel(spark: SparkSession, folder: str, steps: Sequence[str] = STEPS, limit_hours: float = 48.0) -> DataFrame:
    """How far each user gets through ``steps`` within ``limit_hours`` of the first."""
    return timeline.funnel(read_table(spark, folder, "events"), "user_id", "ts", "event_type", steps, timedelta(hours=limit_hours))


SIGNUP_TO_PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
two AS (SELECT a.user_id, a.ts AS start, min(b.ts) AS ts FROM e a JOIN e b ON a.user_id = b.user_id AND b.event_type = 'view'
        AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 2 DAYS WHERE a.event_type = 'signup' GROUP BY 1, 2),
three AS (SELECT a.user_id, a.start, min(b.ts) AS ts FROM two a JOIN e b ON a.user_id = b.user_id AND b.event_type = 'click'
          AND b.ts > a.ts AND b.ts <= a.start + INTERVAL 2 DAYS GROUP BY 1, 2),
four AS (SELECT a.user_id FROM three a JOIN e b ON a.user_id = b.user_id AND b.event_type = 'purchase'
         AND b.ts > a.ts AND b.ts <= a.start + INTERVAL 2 DAYS),
reached AS (
  SELECT user_id, 0 AS k FROM events WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, 1 FROM e WHERE event_type = 'signup'
  UNION ALL SELECT user_id, 2 FROM two UNION ALL SELECT user_id, 3 FROM three UNION ALL SELECT user_id, 4 FROM four)
SELECT user_id, CAST(max(k) AS INTEGER) AS steps_done FROM reached GROUP BY user_id
"""


def session_locations(spark: SparkSession, folder: str, gap_hours: float = 4.0) -> DataFrame:
    """Every user session with each location where the user lived during it, and from when to when.

    A session of one event counts as that moment. Sessions before a buyer's first
    recorded location have no row.
    """
    active = user_sessions(spark, folder, gap_hours).select(buyer_key().alias("buyer"), "user_id", F.col("started_at").alias("start"), F.col("ended_at").alias("stop"), F.col("started_at").alias("session"))
    stays = location_stays(read_table(spark, folder, "buyers"))
    last = active.agg(F.max("stop") + F.expr("INTERVAL 1 DAY")).first()[0]
    until = F.coalesce("valid_to", F.greatest(F.lit(last).cast("timestamp_ntz"), "valid_from"))
    lived = stays.select(F.col("user_id").alias("buyer"), F.col("valid_from").alias("start"), until.alias("stop"), "location")
    found = timeline.overlaps(active, lived, "buyer", timedelta(days=30))
    return found.select("user_id", "session", "location", F.col("start").alias("lived_from"), F.col("stop").alias("lived_to"))


SESSION_LOCATIONS_SQL = f"""
WITH dated AS (SELECT user_id, recorded_at, max(location) AS location FROM buyers GROUP BY 1, 2),
marked AS (
  SELECT *, lag(location) OVER w AS before, row_number() OVER w AS n FROM dated WINDOW w AS (PARTITION BY user_id ORDER BY recorded_at)),
stays AS (
  SELECT user_id AS buyer, location, recorded_at AS f, coalesce(lead(recorded_at) OVER (PARTITION BY user_id ORDER BY recorded_at), TIMESTAMP '9999-01-01') AS t
  FROM marked WHERE n = 1 OR location IS DISTINCT FROM before),
s AS (SELECT 'u' || lpad(CAST(user_id AS VARCHAR), 10, '0') AS buyer, * FROM ({USER_SESSIONS_SQL}))
SELECT s.user_id, started_at AS session, location, greatest(started_at, f) AS lived_from, least(ended_at, t) AS lived_to
FROM s JOIN stays ON s.buyer = stays.buyer
WHERE f < t AND CASE WHEN started_at = ended_at THEN started_at >= f AND started_at < t ELSE started_at < t AND f < ended_at END
"""
