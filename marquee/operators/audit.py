"""Audit-log reports and security detections over login, query, access and grant logs.

Logs arrive late and repeat, so each detection first keeps one row per log
key.  Detections that look at a user's sequence of events never put one
user's whole history in one window partition: trailing-window counts are
computed inside fixed time buckets (with the tail of the previous bucket
copied in as context), and "previous event" lookups run per user and day
with the day boundary stitched from a per-day summary.  A user that owns a
third of the log therefore costs one task per day, not one task overall.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from marquee.functions.timeutil import as_datetime, epoch_micros, ts_lit

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def dedup(df: DataFrame, key: str) -> DataFrame:
    """One row per log key; repeated rows are identical copies."""
    return df.dropDuplicates([key])


def between(col: str, start, end, end_inclusive: bool = True) -> Column:
    upper = F.col(col) <= ts_lit(end) if end_inclusive else F.col(col) < ts_lit(end)
    return (F.col(col) >= ts_lit(start)) & upper


# ---------------------------------------------------------------- log reports


def failed_logins(logins: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Failed logins (``is_success = 'NO'``) of the last ``hours`` hours, newest first."""
    end = as_datetime(as_of)
    rows = dedup(
        logins.where((F.col("is_success") == "NO") & between("event_timestamp", end - dt.timedelta(hours=hours), end)),
        "event_id",
    )
    return rows.select("event_id", "event_timestamp", "user_name", "client_ip", "error_code", "error_message").orderBy(
        F.col("event_timestamp").desc(), F.col("event_id").desc()
    )


def oauth_logins(logins: DataFrame, client_pattern: str, as_of, window: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Recent logins whose client id contains a pattern (any case) or whose first factor is OAuth."""
    end = as_datetime(as_of)
    by_client = F.coalesce(F.lower(F.col("client_application_id")).contains(client_pattern.lower()), F.lit(False))
    by_factor = F.col("first_authentication_factor") == "OAUTH_ACCESS_TOKEN"
    rows = dedup(logins.where(between("event_timestamp", end - window, end) & (by_client | by_factor)), "event_id")
    return rows.select(
        "event_id",
        "event_timestamp",
        "user_name",
        "client_application_id",
        "reported_client_type",
        "first_authentication_factor",
        "is_success",
        "error_message",
    ).orderBy(F.col("event_timestamp").desc(), "event_id")


def user_activity(queries: DataFrame, user: str, as_of, window: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """One user's queries of the last ``window``, newest first."""
    end = as_datetime(as_of)
    rows = dedup(queries.where((F.col("user_name") == user) & between("start_time", end - window, end)), "query_id")
    return rows.select(
        "query_id", "query_text", "query_type", "warehouse_name", "execution_status", "start_time", "total_elapsed_time"
    ).orderBy(F.col("start_time").desc(), "query_id")


def latest_object_access(access: DataFrame, object_name: str, since, k: int = 100) -> DataFrame:
    """The ``k`` newest accesses whose base objects include ``object_name`` (exact)."""
    hit = F.exists("base_objects_accessed", lambda o: o["object_name"] == F.lit(object_name))
    rows = dedup(access.where((F.col("query_start_time") >= ts_lit(since)) & hit), "query_id")
    return (
        rows.select("query_id", "query_start_time", "user_name")
        .orderBy(F.col("query_start_time").desc(), "query_id")
        .limit(k)
    )


def flatten_objects(access: DataFrame, column: str = "direct_objects_accessed") -> DataFrame:
    """One typed row per accessed object and column of a nested access list.

    Objects with an empty or null column list give one row with a null column;
    null or empty object lists give no rows; repeated columns collapse.
    """
    a = dedup(access.select("query_id", "query_start_time", "user_name", column), "query_id")
    objects = a.select("query_id", "query_start_time", "user_name", F.explode(column).alias("o"))
    rows = objects.select(
        "query_id",
        "query_start_time",
        "user_name",
        F.col("o.object_name").alias("object_name"),
        F.explode_outer("o.columns").alias("column_name"),
    )
    return rows.dropDuplicates(["query_id", "object_name", "column_name"])


# Column names treated as sensitive when read (exact, case-sensitive).
SENSITIVE_COLUMNS = ["EMAIL", "PHONE", "SSN", "CARD_NUMBER", "BIRTH_DATE", "HOME_ADDRESS"]


def sensitive_access(access: DataFrame, tags: list[str] = SENSITIVE_COLUMNS) -> DataFrame:
    """Reads of sensitive columns: one row per query, base object and tagged column."""
    return flatten_objects(access, "base_objects_accessed").where(F.col("column_name").isin(tags))


# Privileges whose grant is a possible escalation (exact names).
SENSITIVE_PRIVILEGES = ["OWNERSHIP", "CREATE USER", "CREATE ROLE", "MANAGE GRANTS", "IMPORTED PRIVILEGES"]


def privilege_escalation(grants: DataFrame, as_of, lookback: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Grants of sensitive privileges, or of the account admin role, made in the lookback (revoked ones too)."""
    end = as_datetime(as_of)
    sensitive = F.col("privilege").isin(SENSITIVE_PRIVILEGES) | (
        (F.col("granted_on") == "ROLE") & (F.col("name") == "ACCOUNTADMIN")
    )
    rows = grants.where(between("created_on", end - lookback, end) & sensitive)
    return rows.select(
        "created_on", "grantee_name", "granted_to", "name", "privilege", "granted_on", "granted_by"
    ).orderBy(F.col("created_on").desc(), "grantee_name", "name", "privilege")


# ------------------------------------------------------------------ detections


def trailing_window(
    events: DataFrame, keys: list[str], ts: str, window_us: int, aggs: dict, bucket_us: int = HOUR_US, before: bool = False
) -> DataFrame:
    """For each event, aggregates over the same key's events in ``[t - window, t]``, or ``[t - window, t)`` if ``before``.

    Events are split into fixed time buckets per key; an event also joins the
    next bucket as context when it lies within ``window`` of that bucket's
    start.  A range window inside (key, bucket) then sees every event of the
    trailing interval, and no partition is larger than one key's bucket plus
    its window.  Peers at the same instant are all included.  ``aggs`` maps
    output names to aggregate Columns (e.g. ``F.count(F.lit(1))``).
    """
    if bucket_us < window_us:
        raise ValueError("bucket must be at least as long as the window")
    t = events.withColumn("_t", epoch_micros(F.col(ts))).withColumn("_b", F.floor(F.col("_t") / bucket_us))
    own = t.withColumn("_target", F.lit(True))
    spill = (
        t.where(F.col("_t") >= (F.col("_b") + 1) * bucket_us - window_us)
        .withColumn("_b", F.col("_b") + 1)
        .withColumn("_target", F.lit(False))
    )
    both = own.unionByName(spill)
    w = Window.partitionBy(*keys, "_b").orderBy("_t").rangeBetween(-window_us, -1 if before else 0)
    for name, agg in aggs.items():
        both = both.withColumn(name, agg.over(w))
    return both.where("_target").drop("_t", "_b", "_target")


def trailing_count(events: DataFrame, key: str, ts: str, window_us: int, bucket_us: int = HOUR_US) -> DataFrame:
    """Per event, the number of same-key events in ``[t - window, t]`` (column ``in_window``)."""
    return trailing_window(events, [key], ts, window_us, {"in_window": F.count(F.lit(1))}, bucket_us)


def brute_force(logins: DataFrame, n: int = 3, window: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Each failed login preceded, within ``window``, by at least ``n`` failures of the same name (itself included)."""
    failures = dedup(logins.where(F.col("is_success") == "NO"), "event_id").select(
        "event_id", "user_name", "event_timestamp"
    )
    window_us = int(window.total_seconds() * 1_000_000)
    counted = trailing_count(failures, "user_name", "event_timestamp", window_us, max(HOUR_US, window_us))
    return counted.where(F.col("in_window") >= n).select(
        "event_id", "user_name", "event_timestamp", F.col("in_window").cast(LongType()).alias("failures_in_window")
    )


def ip_location(ip: Column) -> Column:
    """Stand-in location of an IPv4 text a.b.c.d: (b*180/255 - 90, c*360/255 - 180); null otherwise."""
    parts = F.split(ip, r"\.")
    valid = ip.rlike(r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$") & F.forall(parts, lambda p: p.cast("int") <= 255)
    lat = parts[1].cast(DoubleType()) * 180.0 / 255.0 - 90.0
    lon = parts[2].cast(DoubleType()) * 360.0 / 255.0 - 180.0
    return F.when(valid, F.struct(lat.alias("lat"), lon.alias("lon")))


EARTH_RADIUS_KM = 6371.0


def haversine_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two (lat, lon) structs in degrees."""
    p1, p2 = F.radians(a["lat"]), F.radians(b["lat"])
    dp = p2 - p1
    dl = F.radians(b["lon"]) - F.radians(a["lon"])
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def previous_event(events: DataFrame, key: str, ts: str, tie: str, payload: list[str]) -> DataFrame:
    """Attach each event's predecessor (by ``ts`` then ``tie``) within its key as struct ``prev``.

    Runs per (key, day): ``lag`` inside the day, and for a day's first event the
    last event of the key's most recent earlier day, found with a ``lag`` over
    one summary row per (key, day).
    """
    cols = [tie, ts, *payload]
    e = events.withColumn("_day", F.to_date(ts))
    w_day = Window.partitionBy(key, "_day").orderBy(ts, tie)
    e = e.withColumn("_prev", F.lag(F.struct(*cols)).over(w_day))
    lasts = e.groupBy(key, "_day").agg(F.max_by(F.struct(*cols), F.struct(ts, tie)).alias("_last"))
    lasts = lasts.withColumn("_before", F.lag("_last").over(Window.partitionBy(key).orderBy("_day")))
    out = e.join(lasts.select(key, "_day", "_before"), [key, "_day"], "left")
    return out.withColumn("prev", F.coalesce("_prev", "_before")).drop("_prev", "_before", "_day")


def impossible_travel(logins: DataFrame, max_kmh: float = 900.0) -> DataFrame:
    """Consecutive successful logins of one user from places too far apart for the time between them."""
    ok = dedup(logins.where(F.col("is_success") == "YES"), "event_id").select(
        "event_id", "user_name", "event_timestamp", ip_location(F.col("client_ip")).alias("loc")
    )
    paired = previous_event(ok, "user_name", "event_timestamp", "event_id", ["loc"])
    located = paired.where(F.col("prev").isNotNull() & F.col("loc").isNotNull() & F.col("prev.loc").isNotNull())
    hours = (epoch_micros(F.col("event_timestamp")) - epoch_micros(F.col("prev.event_timestamp"))).cast(DoubleType()) / 3.6e9
    scored = located.select(
        "event_id",
        F.col("prev.event_id").alias("prev_event_id"),
        "user_name",
        "event_timestamp",
        haversine_km(F.col("prev.loc"), F.col("loc")).alias("km"),
        hours.alias("hours"),
    ).withColumn("kmh", F.when(F.col("hours") != 0, F.col("km") / F.col("hours")))
    flagged = scored.where((F.col("km") > 0) & ((F.col("hours") == 0) | (F.col("kmh") > max_kmh)))
    return flagged.select("event_id", "prev_event_id", "user_name", "km", "hours", "kmh", "event_timestamp")


def unload_days(queries: DataFrame) -> DataFrame:
    """Stand-in transfer volume: bytes of successful unloads per user and day."""
    unloads = dedup(
        queries.where((F.col("query_type") == "UNLOAD") & (F.col("execution_status") == "SUCCESS")), "query_id"
    )
    return unloads.groupBy("user_name", F.to_date("start_time").alias("day")).agg(
        F.sum("bytes_scanned").cast(LongType()).alias("bytes")
    )


def transfer_spike(queries: DataFrame, days: int = 7, factor: float = 3.0) -> DataFrame:
    """Days whose unloaded bytes exceed ``factor`` times the user's mean over active days of the prior ``days``.

    The trailing mean is a range window over one row per (user, active day),
    so its partitions are bounded by the number of days, not of queries.
    """
    daily = unload_days(queries).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("user_name").orderBy("_d").rangeBetween(-days, -1)
    with_base = daily.withColumn("baseline", F.avg(F.col("bytes").cast(DoubleType())).over(w)).withColumn(
        "prior_days", F.count(F.lit(1)).over(w)
    )
    flagged = with_base.where((F.col("prior_days") > 0) & (F.col("bytes") > F.lit(factor) * F.col("baseline")))
    return flagged.select(
        "user_name", "day", "bytes", "baseline", (F.col("bytes") / F.col("baseline")).alias("ratio")
    )


def unusual_unload(queries: DataFrame, allowed_users: list[str], as_of, window: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Unloads to external areas by users outside the allowed set (failed ones too)."""
    end = as_datetime(as_of)
    rows = dedup(
        queries.where(
            (F.col("query_type") == "UNLOAD")
            & between("start_time", end - window, end)
            & ~F.col("user_name").isin(allowed_users)
        ),
        "query_id",
    )
    return rows.select(
        "query_id", "user_name", "role_name", "start_time", "execution_status", "bytes_scanned", "query_text"
    )


def catalog_recon(queries: DataFrame, n: int = 5) -> DataFrame:
    """Users running at least ``n`` catalog (information_schema) look-ups in one calendar day."""
    lookups = dedup(
        queries.where(F.lower(F.col("query_text")).contains("information_schema")).select(
            "query_id", "user_name", "database_name", "start_time"
        ),
        "query_id",
    )
    g = lookups.groupBy("user_name", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("lookups"),
        F.count_distinct("database_name").cast(LongType()).alias("distinct_databases"),
        F.min("start_time").alias("first_at"),
        F.max("start_time").alias("last_at"),
    )
    return g.where(F.col("lookups") >= n)


def correlate_logs(app_log: DataFrame, queries: DataFrame, pattern: str,
                   window: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Extract a user from raw application log lines and attach that user's queries of the preceding ``window``.

    ``pattern``'s first capture group is the user.  The time condition is made
    an equi-join: each line is matched against the user's queries in its own
    and the previous window-long bucket, then the exact interval
    ``[logged_at - window, logged_at]`` is applied, so a busy user never puts
    all of its queries against all of its lines.  Lines with no user or no
    query keep one row with null query columns.
    """
    w_us = int(window.total_seconds() * 1_000_000)
    lines = app_log.withColumn("user_name", F.nullif(F.regexp_extract("line", pattern, 1), F.lit("")))
    lines = lines.withColumn("_b", F.explode(F.array(
        F.floor(epoch_micros(F.col("logged_at")) / w_us), F.floor(epoch_micros(F.col("logged_at")) / w_us) - 1
    )))
    q = dedup(queries, "query_id").select(
        "user_name", "query_id", "start_time", "query_type", "execution_status", "warehouse_name",
        F.floor(epoch_micros(F.col("start_time")) / w_us).alias("_b"),
    )
    cond = (
        (lines["user_name"] == q["user_name"]) & (lines["_b"] == q["_b"])
        & (q["start_time"] <= lines["logged_at"])
        & (q["start_time"] >= F.timestamp_add("MICROSECOND", F.lit(-w_us), lines["logged_at"]))
    )
    matched = lines.join(q, cond).select(
        "line_id", "logged_at", lines["user_name"], "query_id", "start_time", "query_type", "execution_status",
        "warehouse_name",
    )
    unmatched = app_log.join(matched.select("line_id").distinct(), "line_id", "left_anti").select(
        "line_id", "logged_at", F.nullif(F.regexp_extract("line", pattern, 1), F.lit("")).alias("user_name"),
        *[F.lit(None).cast(t).alias(c) for c, t in [("query_id", "string"), ("start_time", "timestamp_ntz"),
                                                     ("query_type", "string"), ("execution_status", "string"),
                                                     ("warehouse_name", "string")]],
    )
    return matched.unionByName(unmatched)


def user_hygiene(users: DataFrame) -> DataFrame:
    """Users whose login name has no at-sign, who have no default role, or who are disabled."""
    no_at = ~F.coalesce(F.col("login_name").contains("@"), F.lit(False))
    no_role = F.col("default_role").isNull()
    disabled = F.coalesce(F.lower(F.col("disabled").cast("string")) == "true", F.lit(False))
    reasons = F.array_compact(
        F.array(
            F.when(no_at, F.lit("login_name_without_at")),
            F.when(no_role, F.lit("no_default_role")),
            F.when(disabled, F.lit("disabled")),
        )
    )
    return users.select("name", "login_name", "default_role", "disabled", reasons.alias("issues")).where(F.size("issues") > 0)


def takeover_timeline(logins: DataFrame, queries: DataFrame, access: DataFrame, lookback: dt.timedelta = dt.timedelta(days=1),
                      follow: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """First successful logins after a brute-force attack, with what the user did next.

    A login counts when its name was attacked within ``lookback`` before it and nobody
    logged in since the latest attack; ``failures`` are the attack rows of that time.
    Queries, unloads and reads of sensitive columns are counted over ``follow``.
    """
    attacks = brute_force(logins)
    successes = dedup(logins.where(F.col("is_success") == "YES"), "event_id").join(
        attacks.select("user_name").distinct(), "user_name", "left_semi"
    )
    columns = ["event_id", "user_name", "event_timestamp"]
    events = successes.select(*columns, "client_ip", F.lit(False).alias("attack")).unionByName(
        attacks.select(*columns, F.lit(None).cast("string").alias("client_ip"), F.lit(True).alias("attack"))
    )
    aggs = {
        "last_attack": F.max(F.when(F.col("attack"), F.col("event_timestamp"))),
        "last_success": F.max(F.when(~F.col("attack"), F.col("event_timestamp"))),
        "failures": F.count(F.when(F.col("attack"), F.lit(1))),
    }
    lookback_us = int(lookback.total_seconds() * 1_000_000)
    seen = trailing_window(events, ["user_name"], "event_timestamp", lookback_us, aggs, max(DAY_US, lookback_us), before=True)
    unseen = F.col("last_success").isNull() | (F.col("last_success") < F.col("last_attack"))
    takeovers = seen.where(~F.col("attack") & F.col("last_attack").isNotNull() & unseen).select(
        "event_id", "user_name", F.col("event_timestamp").alias("login_time"), "client_ip", "failures"
    )

    # A login meets the queries of its own and the next bucket, so a busy user's history stays apart.
    follow_us = int(follow.total_seconds() * 1_000_000)
    bucket = F.floor(epoch_micros(F.col("login_time")) / follow_us)
    near = takeovers.select("event_id", "user_name", "login_time", F.explode(F.array(bucket, bucket + 1)).alias("_b"))
    log = queries.select("query_id", "user_name", "start_time", "query_type",
                         F.floor(epoch_micros(F.col("start_time")) / follow_us).alias("_b"))
    ran = near.join(log, ["user_name", "_b"]).where(
        (F.col("start_time") >= F.col("login_time"))
        & (F.col("start_time") < F.timestamp_add("MICROSECOND", F.lit(follow_us), F.col("login_time")))
    ).dropDuplicates(["event_id", "query_id"])
    sensitive = sensitive_access(access.join(ran.select("query_id").distinct(), "query_id", "left_semi"))
    counts = ran.join(sensitive.select("query_id", F.lit(1).alias("_read")).distinct(), "query_id", "left").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if(F.col("query_type") == "UNLOAD").alias("unloads"),
        F.count("_read").alias("sensitive_reads"),
    )
    return takeovers.join(counts, "event_id", "left").fillna(0, ["queries", "unloads", "sensitive_reads"])
