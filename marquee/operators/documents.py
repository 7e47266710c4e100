"""Campaign documents: enrichment with names and text clean-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

NOT_APPLICABLE = "N/A"
TRAILING_SPACE = r"(?U)\s+$"


def enrich_documents(docs: DataFrame, clients: DataFrame, campaigns: DataFrame, channels: DataFrame) -> DataFrame:
    """Attach advertiser, campaign and channel names to each document.

    Inner join to the advertiser (documents without one are dropped), then left
    joins to the campaign and to the campaign's channel; missing names become
    ``'N/A'``.  Attributes always come from the joins, never from the title.

    Names depend only on (client, campaign), so the joins run on the distinct
    pairs of those ids and the names are joined back to the documents once
    (null-safe on the campaign): long texts cross the network at most once,
    and not at all when the pair table is small enough to broadcast.
    """
    camp = campaigns.select("campaign_id", "campaign_name", F.col("channel_id").alias("campaign_channel_id"))
    chan = F.broadcast(channels.select(F.col("channel_id").alias("campaign_channel_id"), "channel_name"))
    names = (
        docs.select("client_id", "campaign_id")
        .distinct()
        .join(clients.select("client_id", "client_name"), "client_id")
        .join(camp, "campaign_id", "left")
        .join(chan, "campaign_channel_id", "left")
        .select(
            F.col("client_id").alias("n_client_id"),
            F.col("campaign_id").alias("n_campaign_id"),
            "client_name",
            F.coalesce("campaign_name", F.lit(NOT_APPLICABLE)).alias("campaign_name"),
            F.coalesce("channel_name", F.lit(NOT_APPLICABLE)).alias("channel_name"),
        )
    )
    on = (docs["client_id"] == names["n_client_id"]) & docs["campaign_id"].eqNullSafe(names["n_campaign_id"])
    return docs.join(names, on).select(
        "doc_id",
        "client_id",
        "client_name",
        "campaign_id",
        "campaign_name",
        "channel_name",
        "doc_type",
        "title",
        "content",
        "created_date",
        "data_region",
        "authorized_ids",
    )


def kept_lines(text: Column) -> Column:
    """Lines of ``text`` with trailing white space removed and empty lines dropped, in order."""
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, TRAILING_SPACE, ""))
    return F.filter(trimmed, lambda line: line != F.lit(""))


def clean_document_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Reassemble each document's text without blank lines and trailing spaces.

    Works per row with array functions (split, transform, filter, join), so the
    whole text of every document is processed without exploding it into lines
    or shuffling.
    """
    lines = kept_lines(F.col(text))
    return docs.select(
        key,
        F.coalesce(F.array_join(lines, "\n"), F.lit("")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast(IntegerType()).alias("line_count"),
    )


def reassemble_text(lines: DataFrame, key: str, line_no: str, line: str) -> DataFrame:
    """Rebuild documents stored one line per row: blank lines dropped, right-trimmed, in line order.

    Lines are grouped per document and sorted by line number inside the
    aggregate (``array_sort`` of structs), so no global ordering is needed.
    """
    kept = lines.select(key, line_no, F.regexp_replace(F.col(line), TRAILING_SPACE, "").alias("line")).where(
        F.col("line") != ""
    )
    grouped = kept.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(line_no, "line"))).alias("parts"))
    return grouped.select(key, F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("text"))
