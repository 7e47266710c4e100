"""Publishing governed data: row policies, masking, projection and shares.

Policies run once per principal as expressions over the source, and the
per-principal results are stacked with ``unionByName`` -- the principal list
is a short parameter, so no cross join with a principals table is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from marquee.functions.policies import is_privileged, mask_email_text, regional_row_filter
from marquee.functions.timeutil import date_lit
from marquee.operators.people import linked_ids
from marquee.operators.relational import flatten_json
from marquee.sources.files import update_where


def row_policy(docs: DataFrame, principals: list[str], columns: list[str], region_col: str = "data_region") -> DataFrame:
    """Rows each principal may see under the regional policy (default deny), tagged with the principal."""
    parts = [
        docs.where(regional_row_filter(p, region_col)).select(F.lit(p).alias("principal"), *columns) for p in principals
    ]
    return reduce(DataFrame.unionByName, parts)


def mask_columns(df: DataFrame, principal: str, email_cols: list[str], hidden_cols: dict[str, object]) -> DataFrame:
    """Unless the principal is privileged: mask e-mail text and null out hidden columns (typed nulls)."""
    if is_privileged(principal):
        return df
    out = df
    for c in email_cols:
        out = out.withColumn(c, mask_email_text(F.col(c)))
    for c, dtype in hidden_cols.items():
        out = out.withColumn(c, F.lit(None).cast(dtype))
    return out


def masked_campaigns(campaigns: DataFrame, clients: DataFrame, principals: list[str]) -> DataFrame:
    """Campaign budgets and advertiser comments as each principal may see them."""
    base = campaigns.select("campaign_id", "client_id", "budget").join(
        clients.select("client_id", "client_name", "comment"), "client_id"
    )
    parts = [
        mask_columns(base, p, ["comment"], {"budget": DecimalType(12, 2)}).select(
            F.lit(p).alias("principal"), "campaign_id", "client_name", "comment", "budget"
        )
        for p in principals
    ]
    return reduce(DataFrame.unionByName, parts)


def publish_view(df: DataFrame, principal: str, drop_columns: list[str], region_col: str = "data_region") -> DataFrame:
    """Row policy first, then the projection policy (dropped columns never leave)."""
    return df.where(regional_row_filter(principal, region_col)).drop(*drop_columns)


def publish_share(df: DataFrame, principal: str, drop_columns: list[str], path: str) -> DataFrame:
    """Write the governed view as a new Parquet snapshot folder and return what was published.

    ``errorifexists`` refuses to overwrite an existing snapshot, so a path that
    is being read is never replaced; the returned frame reads the snapshot back.
    """
    view = publish_view(df, principal, drop_columns)
    view.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def audience_overlap(exposures: DataFrame, conversions: DataFrame, identity: DataFrame, k: int) -> DataFrame:
    """Campaign audience overlap between two parties through an identity graph.

    ``exposures`` (campaign_id, a_id of party A) and ``conversions`` (b_id of party B) meet in
    the people that ``identity`` (a_id, b_id) makes of their ids: a person with several ids
    counts once, and ids may be linked through those of a third party.  Ids of different
    parties must differ, and an id without links is a person of its own.  The result carries
    counts and match rates, never ids, and groups with fewer than ``k`` matched people are
    suppressed.
    """
    people = linked_ids(identity)

    def persons(ids: DataFrame, column: str) -> DataFrame:
        named = ids.join(people.withColumnRenamed("id", column), column, "left")
        return named.withColumn("person", F.coalesce("person", column)).drop(column).distinct()

    reach = persons(exposures.select("campaign_id", "a_id").where("a_id IS NOT NULL").distinct(), "a_id")
    matched = reach.join(persons(conversions.select("b_id").distinct(), "b_id"), "person", "left_semi")
    audience = reach.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("audience"))
    hits = matched.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("matched"))
    out = audience.join(hits, "campaign_id", "left").fillna(0, ["matched"])
    return out.where(F.col("matched") >= k).select(
        "campaign_id",
        F.col("audience").cast("bigint"),
        F.col("matched").cast("bigint"),
        F.round(F.col("matched") / F.col("audience") * 100, 2).alias("match_rate_pct"),
    )


def drop_unmapped_accounts(docs: DataFrame, accounts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents whose access lists keep only ids of ``accounts``, in their order; all else stays as it was.

    Null and empty lists stay, and a list that loses all its ids becomes empty.  Only list
    entries are matched, and only documents that lose one are changed.
    """
    entries = docs.select(key, F.posexplode("authorized_ids").alias("position", "account_id"))
    dead = entries.join(accounts.select("account_id").distinct(), "account_id", "left_anti").groupBy(key).agg(
        F.collect_set("position").alias("_dead")
    )
    live = F.filter("authorized_ids", lambda _, i: ~F.array_contains("_dead", i))
    return update_where(docs.join(dead, key, "left"), F.col("_dead").isNotNull(), {"authorized_ids": live}).select(*docs.columns)


def network_changes(current: DataFrame, feed: DataFrame, as_of, warn_days: int = 7) -> DataFrame:
    """A new feed of network ranges against the rules in place, with ranges that expire.

    Both have JSON arrays of ``{ipv4_prefix, effective, expires}`` in ``ranges``, in any
    number of rows.  Dates come from the new feed, or for removed ranges from the rules.
    """
    element = StructType().add("ipv4_prefix", "string").add("effective", "date").add("expires", "date")
    old, new = (flatten_json(df, "ranges", element).dropDuplicates(["ipv4_prefix"]) for df in (current, feed))
    both = new.select("ipv4_prefix", F.struct("*").alias("new")).join(
        old.select("ipv4_prefix", F.struct("*").alias("old")), "ipv4_prefix", "full"
    )
    change = F.when(F.col("old").isNull(), "ADD").when(F.col("new").isNull(), "REMOVE").otherwise("KEEP")
    rule = both.select("ipv4_prefix", change.alias("change"), F.coalesce("new", "old").alias("rule"))
    days_left = F.datediff("rule.expires", date_lit(as_of))
    state = F.when(days_left <= 0, "EXPIRED").when(days_left <= warn_days, "EXPIRING").otherwise("ACTIVE")
    return rule.select("ipv4_prefix", "change", "rule.effective", "rule.expires", state.alias("state"))
