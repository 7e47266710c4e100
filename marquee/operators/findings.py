"""Security findings: one table fed by all detections, an outbox and at-least-once delivery.

Each hit gets a stable 64-bit ``finding_id`` hashed from the detection name
and the hit's key, so reruns produce the same ids and the id is the
idempotency key everywhere downstream (append, outbox, ledger).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from marquee.functions.timeutil import as_datetime, epoch_seconds, ts_lit
from marquee.operators import audit as A
from marquee.operators import grants as G
from marquee.sources import files

FINDING_COLUMNS = ["detection_name", "source_key", "finding_id", "severity", "user_name", "detected_at", "details"]
FINDING_KEY = ["detection_name", "source_key"]
LEDGER_SCHEMA = StructType(
    [
        StructField("finding_id", LongType()),
        StructField("status", StringType()),
        StructField("attempted_at", TimestampNTZType()),
    ]
)
SOURCETYPE = "audit:finding"


def finding_id(detection: Column, key: Column) -> Column:
    """Deterministic 64-bit id of (detection name, source key)."""
    return F.xxhash64(detection, key)


def as_findings(hits: DataFrame, name: str, severity: str, key_cols: list[str], user: str, at: Column,
                details: Column) -> DataFrame:
    """Shape one detection's hits as finding rows."""
    # concat_ws passes nulls over, which would give different keys one text.
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast(StringType()), F.lit("")) for c in key_cols])
    return hits.select(
        F.lit(name).alias("detection_name"),
        key.alias("source_key"),
        F.lit(severity).alias("severity"),
        F.col(user).alias("user_name"),
        at.cast(TimestampNTZType()).alias("detected_at"),
        details.alias("details"),
    ).withColumn("finding_id", finding_id(F.col("detection_name"), F.col("source_key"))).select(*FINDING_COLUMNS)


def day_start(col: str) -> Column:
    return F.col(col).cast(TimestampNTZType())


def run_detections(logins: DataFrame, queries: DataFrame, access: DataFrame, grants: DataFrame, as_of) -> DataFrame:
    """All eight detections with their default parameters, as one findings frame."""
    parts = [
        as_findings(A.brute_force(logins), "brute_force", "HIGH", ["event_id"], "user_name",
                    F.col("event_timestamp"), F.format_string("%d failed logins within 10 minutes", "failures_in_window")),
        as_findings(A.impossible_travel(logins), "impossible_travel", "HIGH", ["event_id"], "user_name",
                    F.col("event_timestamp"),
                    F.format_string("%.1f km in %.3f h after event %d", "km", "hours", "prev_event_id")),
        as_findings(A.privilege_escalation(grants, as_of), "privilege_escalation", "CRITICAL",
                    ["created_on", "grantee_name", "name", "privilege"], "grantee_name", F.col("created_on"),
                    F.format_string("%s on %s %s granted by %s", "privilege", "granted_on", "name", "granted_by")),
        as_findings(A.transfer_spike(queries), "transfer_spike", "MEDIUM", ["user_name", "day"], "user_name",
                    day_start("day"), F.format_string("%d bytes unloaded, %.1fx the recent mean", "bytes", "ratio")),
        as_findings(A.unusual_unload(queries, ["SVC_BI_REFRESH"], as_of), "unusual_unload", "MEDIUM", ["query_id"],
                    "user_name", F.col("start_time"), F.format_string("unload by %s (%s)", "user_name", "execution_status")),
        as_findings(A.catalog_recon(queries), "catalog_recon", "LOW", ["user_name", "day"], "user_name",
                    day_start("day"), F.format_string("%d catalog look-ups", "lookups")),
        as_findings(G.unexpected_role(queries, grants), "unexpected_role", "MEDIUM", ["query_id"], "user_name",
                    F.col("start_time"), F.format_string("query under role %s", "role_name")),
        as_findings(A.sensitive_access(access), "sensitive_access", "LOW", ["query_id", "object_name", "column_name"],
                    "user_name", F.col("query_start_time"), F.format_string("read %s.%s", "object_name", "column_name")),
    ]
    return reduce(DataFrame.unionByName, parts).dropDuplicates(FINDING_KEY)


def append_findings(findings: DataFrame, table_path: str, run_id: str) -> DataFrame:
    """Append only findings whose detection and source key are not already stored; a rerun adds nothing.

    Each append is a new folder under the table; the table is the union of
    its complete folders.
    """
    spark = findings.sparkSession
    existing = [f"{table_path}/{n}" for n in files.list_children(spark, table_path) if n.startswith("run=")]
    existing = [p for p in existing if files.complete(spark, p)]
    new = findings
    if existing:
        stored = spark.read.parquet(*existing).select(*FINDING_KEY)
        new = findings.join(stored, FINDING_KEY, "left_anti")
    # A run may be repeated when there is more to find, so its id does not decide what is written.
    target = files.write_once(new.select(*FINDING_COLUMNS), table_path, f"run={run_id}-{uuid.uuid4().hex[:8]}")
    return spark.read.parquet(*existing, target).select(*FINDING_COLUMNS)


def envelope(detected_at: str = "detected_at") -> Column:
    """Delivery envelope: JSON with the event time (epoch seconds), source type and the finding."""
    event = F.struct("detection_name", "severity", "user_name", "details", "finding_id")
    return F.to_json(
        F.struct(
            epoch_seconds(F.col(detected_at)).alias("time"),
            F.lit(SOURCETYPE).alias("sourcetype"),
            event.alias("event"),
        )
    )


def findings_outbox(findings: DataFrame, ledger: DataFrame, as_of, age: dt.timedelta | None = dt.timedelta(hours=2),
                    limit: int = 500) -> DataFrame:
    """The oldest undelivered findings of the last ``age`` (None: any age), at most ``limit``, as envelopes."""
    end = as_datetime(as_of)
    window = F.col("detected_at") <= ts_lit(end)
    if age is not None:
        window = window & (F.col("detected_at") >= ts_lit(end - age))
    delivered = ledger.where(F.col("status") == "delivered").select("finding_id")
    pending = findings.where(window).join(delivered, "finding_id", "left_anti")
    return (
        pending.orderBy("detected_at", "finding_id")
        .limit(limit)
        .select("detection_name", "source_key", "finding_id", "detected_at", envelope().alias("envelope"))
    )


def deliver(outbox: DataFrame, send: Callable[[str], bool], attempted_at) -> DataFrame:
    """Send every envelope from the executors and return one outcome row per finding.

    ``send`` is called once per envelope inside ``mapInPandas``; a task retry
    may call it again for the same finding, so delivery is at least once and
    the receiver deduplicates on ``finding_id``.  Exceptions count as failures.
    """
    stamp = as_datetime(attempted_at)

    def run(batches):
        import pandas as pd

        for pdf in batches:
            statuses = []
            for env in pdf["envelope"]:
                try:
                    statuses.append("delivered" if send(env) else "failed")
                except Exception:
                    statuses.append("failed")
            yield pd.DataFrame({"finding_id": pdf["finding_id"].astype("int64"), "status": statuses,
                                "attempted_at": [stamp] * len(pdf)})

    return outbox.select("finding_id", "envelope").mapInPandas(run, LEDGER_SCHEMA)


def record_deliveries(outcomes: DataFrame, ledger_path: str, run_id: str) -> DataFrame:
    """Write this run's outcomes once as a new ledger folder and report pushed and failed counts.

    The outcomes are materialized by the write itself, so the side effects run
    once per task attempt; counts are read back from what was written.
    """
    spark = outcomes.sparkSession
    target = files.write_once(outcomes, ledger_path, f"run={run_id}-")
    written = spark.read.parquet(target)
    return written.agg(
        F.count_if(F.col("status") == "delivered").cast(LongType()).alias("pushed"),
        F.count_if(F.col("status") != "delivered").cast(LongType()).alias("failed"),
    )


def read_ledger(spark, ledger_path: str) -> DataFrame:
    runs = [f"{ledger_path}/{n}" for n in files.list_children(spark, ledger_path) if n.startswith("run=")]
    runs = [p for p in runs if files.complete(spark, p)]
    if not runs:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(*runs)
