"""Role hierarchy and grants: closure, effective privileges, revocation impact and diffs.

Grant rows are in force at time t when ``created_on <= t`` and the row was
not deleted by t.  A role grant (granted_on ROLE, granted_to ROLE) makes role
``name`` part of role ``grantee_name``; a user grant (granted_to USER) gives
the user role ``name``; every user also holds PUBLIC.

The closure is computed over the *role* graph (roles are few compared with
users and privileges) by semi-naive iteration: each round joins only the
newly found pairs to the edges and removes pairs already known, so cycles
end the loop instead of looping.  Each round's result is checkpointed to the
shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.timeutil import as_datetime, ts_lit
from marquee.session import checkpoint_root

PUBLIC = "PUBLIC"


def in_force(grants: DataFrame, at) -> DataFrame:
    t = ts_lit(at)
    return grants.where((F.col("created_on") <= t) & (F.col("deleted_on").isNull() | (F.col("deleted_on") > t)))


def role_edges(grants: DataFrame) -> DataFrame:
    """Parent role -> member role edges from role-to-role grants."""
    rows = grants.where((F.col("granted_to") == "ROLE") & (F.col("granted_on") == "ROLE"))
    return rows.select(F.col("grantee_name").alias("parent"), F.col("name").alias("child")).distinct()


CUT_EVERY = 4


def _cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, cutting its lineage."""
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    cut = cached.checkpoint(eager=True)
    cached.unpersist()
    return cut


def _grow(known: DataFrame, new: DataFrame, round_no: int) -> DataFrame:
    """Add a round's (materialized) new rows; the accumulated result is checkpointed every few rounds."""
    merged = known.unionByName(new)
    return _cut(merged.coalesce(max(1, known.rdd.getNumPartitions()))) if round_no % CUT_EVERY == 0 else merged


def role_closure(edges: DataFrame) -> DataFrame:
    """Every (ancestor, descendant) pair of the role graph, each role its own ancestor.

    Semi-naive fixed point: only the frontier is expanded each round.  Known
    pairs are never added again, so cycles end too.
    """
    roles = edges.select(F.col("parent").alias("r")).union(edges.select(F.col("child").alias("r"))).distinct()
    known = _cut(roles.select(F.col("r").alias("ancestor"), F.col("r").alias("descendant")))
    frontier = known
    for round_no in count(1):
        step = (
            frontier.join(edges, frontier["descendant"] == edges["parent"])
            .select("ancestor", F.col("child").alias("descendant"))
            .distinct()
        )
        new = _cut(step.join(known, ["ancestor", "descendant"], "left_anti"))
        if new.isEmpty():
            return known
        known = _grow(known, new, round_no)
        frontier = new


def user_roles(grants: DataFrame) -> DataFrame:
    """Directly granted (user, role) pairs plus PUBLIC for every user."""
    users = grants.where(F.col("granted_to") == "USER")
    direct = users.where(F.col("granted_on") == "ROLE").select(
        F.col("grantee_name").alias("user_name"), F.col("name").alias("role")
    )
    public = users.select(F.col("grantee_name").alias("user_name"), F.lit(PUBLIC).alias("role"))
    return direct.unionByName(public).distinct()


def held_roles(grants: DataFrame) -> DataFrame:
    """Every (user, role) a user holds directly, through PUBLIC, or below a held role."""
    closure = role_closure(role_edges(grants))
    direct = user_roles(grants)
    below = direct.join(closure, direct["role"] == closure["ancestor"]).select(
        "user_name", F.col("descendant").alias("role")
    )
    return direct.unionByName(below).distinct()


def effective_grants(grants: DataFrame, at) -> DataFrame:
    """Who holds each object privilege at time ``at``, directly or through the role hierarchy."""
    live = in_force(grants, at)
    held = held_roles(live)
    privs = live.where((F.col("granted_to") == "ROLE") & (F.col("granted_on") != "ROLE")).select(
        F.col("grantee_name").alias("role"), "privilege", "granted_on", "name"
    )
    return held.join(privs, "role").select("user_name", "privilege", "granted_on", "name").distinct()


def revocation_impact(grants: DataFrame, at, revoked: DataFrame) -> DataFrame:
    """Privileges users would lose if the ``revoked`` grant rows were removed (no other path left)."""
    before = effective_grants(grants, at)
    # Grant rows carry nullable columns (deleted_on), so rows are matched null-safely.
    r = revoked.select(*[F.col(c).alias(f"_r_{c}") for c in grants.columns])
    same = None
    for c in grants.columns:
        part = grants[c].eqNullSafe(r[f"_r_{c}"])
        same = part if same is None else same & part
    after = effective_grants(grants.join(r, same, "left_anti"), at)
    return before.join(after, ["user_name", "privilege", "granted_on", "name"], "left_anti")


def snapshot(grants: DataFrame, at) -> DataFrame:
    return in_force(grants, at).select("granted_to", "grantee_name", "privilege", "granted_on", "name").distinct()


def snapshot_diff(desired: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """Members only in ``desired`` ('added') or only in ``current`` ('removed'): two anti joins."""
    added = desired.join(current, keys, "left_anti").withColumn("change", F.lit("added"))
    removed = current.join(desired, keys, "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed)


def grant_snapshot_diff(grants: DataFrame, t1, t2) -> DataFrame:
    """Grants added and removed between two points in time."""
    keys = ["granted_to", "grantee_name", "privilege", "granted_on", "name"]
    return snapshot_diff(snapshot(grants, t2), snapshot(grants, t1), keys).select(*keys, "change")


def role_path_intervals(grants: DataFrame) -> DataFrame:
    """Time intervals in which a user holds a role, one row per path interval.

    A user->role path is valid while all its grant rows are in force: from the
    latest ``created_on`` to the earliest ``deleted_on`` of its rows.  Paths
    are grown from the user grants along role edges, intersecting intervals
    and dropping empty ones; a round adds only intervals not seen before, so
    cycles end the loop.
    """
    far = ts_lit("9999-12-31 00:00:00")
    live_until = F.coalesce(F.col("deleted_on"), far)
    edges = grants.where((F.col("granted_to") == "ROLE") & (F.col("granted_on") == "ROLE")).select(
        F.col("grantee_name").alias("parent"), F.col("name").alias("child"),
        F.col("created_on").alias("e_lo"), live_until.alias("e_hi"),
    ).where(F.col("e_lo") < F.col("e_hi"))
    direct = grants.where((F.col("granted_to") == "USER") & (F.col("granted_on") == "ROLE")).select(
        F.col("grantee_name").alias("user_name"), F.col("name").alias("role"),
        F.col("created_on").alias("lo"), live_until.alias("hi"),
    ).where(F.col("lo") < F.col("hi"))
    keys = ["user_name", "role", "lo", "hi"]
    known = _cut(direct.distinct())
    frontier = known
    for round_no in count(1):
        step = (
            frontier.join(edges, frontier["role"] == edges["parent"])
            .select(
                "user_name",
                F.col("child").alias("role"),
                F.greatest("lo", "e_lo").alias("lo"),
                F.least("hi", "e_hi").alias("hi"),
            )
            .where(F.col("lo") < F.col("hi"))
            .distinct()
        )
        new = _cut(step.join(known, keys, "left_anti"))
        if new.isEmpty():
            return known
        known = _grow(known, new, round_no)
        frontier = new


def unexpected_role(queries: DataFrame, grants: DataFrame) -> DataFrame:
    """Queries run under a role the user did not hold at the query's start time.

    Each query is anti-joined, on (user, role), to the role-holding intervals
    that contain its start time; PUBLIC is always held.
    """
    q = queries.dropDuplicates(["query_id"]).where(F.col("role_name") != PUBLIC)
    held = role_path_intervals(grants)
    cond = (
        (q["user_name"] == held["user_name"])
        & (q["role_name"] == held["role"])
        & (held["lo"] <= q["start_time"])
        & (q["start_time"] < held["hi"])
    )
    return q.join(held, cond, "left_anti").select("query_id", "user_name", "role_name", "start_time", "query_type")


def entitlement_check(requests: DataFrame, held: DataFrame, role_privileges: DataFrame, database_role: str,
                      broad_role: str, blanket_privilege: str, all_models: str = "*") -> DataFrame:
    """Whether each (user, function, kind, model) request may run.

    A caller needs the database role **and** the blanket privilege or a
    per-function privilege; aggregate functions also need the broad role;
    a model needs a grant for that model or for all models.  ``held`` is
    (user_name, role) including inherited roles; ``role_privileges`` is
    (role, privilege, object_name) with privileges ``USE FUNCTION`` (object =
    function name) and ``USE MODEL`` (object = model name or ``*``).
    """
    roles = held.groupBy("user_name").agg(F.collect_set("role").alias("roles"))
    # One short list of privileges for each user, so that a request needs no id and stays one row.
    privileges = held.join(role_privileges, "role").groupBy("user_name").agg(
        F.collect_set(F.struct("privilege", "object_name")).alias("privileges")
    )

    def granted(test) -> F.Column:
        return F.coalesce(F.exists("privileges", lambda p: F.coalesce(test(p), F.lit(False))), F.lit(False))

    function_ok = granted(lambda p: (p["privilege"] == blanket_privilege)
                          | ((p["privilege"] == "USE FUNCTION") & (p["object_name"] == F.col("function_name"))))
    model_ok = granted(lambda p: (p["privilege"] == "USE MODEL")
                       & (p["object_name"].isin(all_models) | (p["object_name"] == F.col("model_name"))))
    j = requests.join(roles, "user_name", "left").join(privileges, "user_name", "left")
    j = j.withColumn("function_ok", function_ok).withColumn("model_grant", model_ok)
    has_db = F.coalesce(F.array_contains("roles", database_role), F.lit(False))
    has_broad = F.coalesce(F.array_contains("roles", broad_role), F.lit(False))
    agg_ok = (F.col("function_kind") != "aggregate") | has_broad
    m_ok = F.col("model_name").isNull() | F.col("model_grant")
    reason = (
        F.when(~has_db, F.lit("missing database role"))
        .when(~F.col("function_ok"), F.lit("missing function privilege"))
        .when(~agg_ok, F.lit("aggregate needs broad role"))
        .when(~m_ok, F.lit("model not granted"))
    )
    return j.select(
        "user_name", "function_name", "function_kind", "model_name",
        (has_db & F.col("function_ok") & agg_ok & m_ok).alias("allowed"), reason.alias("reason"),
    )


def grant_plan(intended: DataFrame, actual: DataFrame, level_roles: dict[str, str]) -> DataFrame:
    """One GRANT statement per intended (role, access level); unknown levels become a comment.

    Statements are only generated, never executed; ``already_held`` marks
    grants the role holds today (``actual`` is (role, granted_role)).
    """
    levels = intended.sparkSession.createDataFrame(list(level_roles.items()), "access_level string, granted_role string")
    plan = intended.join(F.broadcast(levels), "access_level", "left")
    held = actual.select(F.col("role").alias("role_name"), "granted_role").distinct().withColumn("held", F.lit(True))
    plan = plan.join(held, ["role_name", "granted_role"], "left")
    statement = F.when(
        F.col("granted_role").isNotNull(),
        F.format_string("GRANT DATABASE ROLE %s TO ROLE %s;", F.col("granted_role"), F.col("role_name")),
    ).otherwise(F.format_string("-- unknown access level '%s' for role %s", F.col("access_level"), F.col("role_name")))
    return plan.select(
        "role_name", "access_level", "granted_role", statement.alias("statement"),
        F.coalesce("held", F.lit(False)).alias("already_held"),
    )


def unused_role_grants(grants: DataFrame, queries: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Role grants to users that none of the user's queries of the last ``days`` days needed.

    A query needs a grant when its role comes from that grant alone; where two grants
    of a user both give the role, neither is needed for it.
    """
    live = in_force(grants, as_of)
    granted = live.where((F.col("granted_to") == "USER") & (F.col("granted_on") == "ROLE")).groupBy(
        F.col("grantee_name").alias("user_name"), F.col("name").alias("role_name")
    ).agg(F.min("created_on").alias("granted_at"))
    pairs = granted.select("user_name", "role_name")
    below = pairs.join(role_closure(role_edges(live)), F.col("role_name") == F.col("ancestor")).select(
        "user_name", "role_name", F.col("descendant").alias("used_role")
    )
    gives = below.unionByName(pairs.withColumn("used_role", F.col("role_name"))).distinct()
    sole = gives.groupBy("user_name", "used_role").agg(
        F.count(F.lit(1)).alias("grants"), F.min("role_name").alias("role_name")
    ).where("grants = 1")
    used = queries.where(F.col("start_time") <= ts_lit(as_of)).groupBy("user_name", F.col("role_name").alias("used_role")).agg(
        F.max("start_time").alias("last_used")
    )
    needed = used.join(sole, ["user_name", "used_role"]).groupBy("user_name", "role_name").agg(
        F.max("last_used").alias("last_needed")
    )
    since = ts_lit(as_datetime(as_of) - dt.timedelta(days=days))
    return granted.join(needed, ["user_name", "role_name"], "left").where(
        F.col("last_needed").isNull() | (F.col("last_needed") < since)
    )


def still_held(disabled: DataFrame, grants: DataFrame, accounts: DataFrame, ai_grants: DataFrame, activity: DataFrame, as_of) -> DataFrame:
    """What disabled users (``user_name``) hold at ``as_of``: roles, document accounts and credit limits.

    ``activity`` (user_name, at) are their logins and queries; the latest up to ``as_of`` goes with each row.
    """
    roles = in_force(grants, as_of).where((F.col("granted_to") == "USER") & (F.col("granted_on") == "ROLE"))
    limits = in_force(ai_grants, as_of).where(F.col("grant_kind") == "CREDIT LIMIT")
    held = roles.select(F.col("grantee_name").alias("user_name"), F.lit("ROLE").alias("kind"), "name").unionByName(
        accounts.select("user_name", F.lit("ACCOUNT").alias("kind"), F.col("account_id").alias("name"))
    ).unionByName(limits.select(F.col("grantee_name").alias("user_name"), F.lit("CREDIT LIMIT").alias("kind"), F.col("grant_name").alias("name")))
    users = disabled.select("user_name").distinct()
    active = activity.where(F.col("at") <= ts_lit(as_of)).join(users, "user_name", "left_semi").groupBy("user_name").agg(F.max("at").alias("last_active"))
    return held.join(users, "user_name", "left_semi").distinct().join(active, "user_name", "left")


def access_changes(held: DataFrame, old: DataFrame, new: DataFrame, calls: DataFrame, levels: dict[str, str], full_only: list[str]) -> DataFrame:
    """Users whose access to AI functions a plan would change, with how many of their ``calls`` it would refuse.

    ``held`` is (user_name, role) with inherited roles; ``old`` and ``new`` are (role, grant_name)
    as granted now and as planned; ``levels`` names the grants for FULL and FUNCTIONS.
    ``full_only`` functions need FULL, all others either level.
    """
    def level(rights: DataFrame, name: str) -> DataFrame:
        own = held.join(rights, "role").groupBy("user_name").agg(F.collect_set("grant_name").alias("own"))
        has = [F.array_contains("own", levels[x]) for x in ("FULL", "FUNCTIONS")]
        return own.select("user_name", F.when(has[0], "FULL").when(has[1], "FUNCTIONS").alias(name))

    users = held.select("user_name").distinct().join(level(old, "old_level"), "user_name", "left").join(level(new, "new_level"), "user_name", "left")
    changed = users.fillna("NONE", ["old_level", "new_level"]).where("old_level != new_level")

    def allows(name: str):
        return F.when(F.col("function_name").isin(full_only), F.col(name) == "FULL").otherwise(F.col(name) != "NONE")

    refused = calls.join(changed, "user_name").where(allows("old_level") & ~allows("new_level")).groupBy("user_name").agg(F.count("*").alias("lost_calls"))
    return changed.join(refused, "user_name", "left").fillna(0, ["lost_calls"])
