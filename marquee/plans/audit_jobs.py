"""Audit-log report and detection jobs over the log tables of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import audit as A
from marquee.operators import grants as G
from marquee.sources.tables import TableSet

AS_OF = "2025-12-31 12:00:00"
SERVICE_USER = "SVC_BI_REFRESH"


def failed_logins(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return A.failed_logins(TableSet(spark, folder)["login_history"], as_of)


def oauth_logins(spark: SparkSession, folder: str, as_of=AS_OF, pattern: str = "reportdesk") -> DataFrame:
    return A.oauth_logins(TableSet(spark, folder)["login_history"], pattern, as_of)


def user_activity(spark: SparkSession, folder: str, as_of=AS_OF, user: str = SERVICE_USER) -> DataFrame:
    return A.user_activity(TableSet(spark, folder)["query_log"], user, as_of)


def latest_object_access(
    spark: SparkSession, folder: str, object_name="MARKETING.CORE.CONTACTS", since="2025-12-01 00:00:00", k: int = 100
) -> DataFrame:
    return A.latest_object_access(TableSet(spark, folder)["access_history"], object_name, since, k)


def flatten_access_objects(spark: SparkSession, folder: str) -> DataFrame:
    return A.flatten_objects(TableSet(spark, folder)["access_history"], "direct_objects_accessed")


def sensitive_access(spark: SparkSession, folder: str) -> DataFrame:
    return A.sensitive_access(TableSet(spark, folder)["access_history"])


def privilege_escalation(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return A.privilege_escalation(TableSet(spark, folder)["grant_history"], as_of)


def brute_force(spark: SparkSession, folder: str, n: int = 3, minutes: int = 10) -> DataFrame:
    return A.brute_force(TableSet(spark, folder)["login_history"], n, dt.timedelta(minutes=minutes))


def impossible_travel(spark: SparkSession, folder: str, max_kmh: float = 900.0) -> DataFrame:
    return A.impossible_travel(TableSet(spark, folder)["login_history"], max_kmh).drop("event_timestamp")


def transfer_spike(spark: SparkSession, folder: str, days: int = 7, factor: float = 3.0) -> DataFrame:
    return A.transfer_spike(TableSet(spark, folder)["query_log"], days, factor)


def unusual_unload(spark: SparkSession, folder: str, as_of=AS_OF, allowed=(SERVICE_USER,)) -> DataFrame:
    return A.unusual_unload(TableSet(spark, folder)["query_log"], list(allowed), as_of)


def catalog_recon(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return A.catalog_recon(TableSet(spark, folder)["query_log"], n)


def unexpected_role(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return G.unexpected_role(t["query_log"], t["grant_history"])


def effective_grants(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return G.effective_grants(TableSet(spark, folder)["grant_history"], as_of)


def revocation_impact(spark: SparkSession, folder: str, as_of=AS_OF, role: str = "SYSADMIN") -> DataFrame:
    grants = TableSet(spark, folder)["grant_history"]
    revoked = G.in_force(grants, as_of).where(
        (F.col("granted_to") == "ROLE") & (F.col("granted_on") == "ROLE") & (F.col("grantee_name") == role)
    )
    return G.revocation_impact(grants, as_of, revoked)


def grant_snapshot_diff(spark: SparkSession, folder: str, t1="2025-11-01 00:00:00", t2=AS_OF) -> DataFrame:
    return G.grant_snapshot_diff(TableSet(spark, folder)["grant_history"], t1, t2)


def takeover_timeline(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return A.takeover_timeline(t["login_history"], t["query_log"], t["access_history"])


def unused_role_grants(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    t = TableSet(spark, folder)
    return G.unused_role_grants(t["grant_history"], t["query_log"], as_of, days)
