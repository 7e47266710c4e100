"""Declared metrics over a star schema.

A ``MetricModel`` names dimensions (with synonyms), additive base measures and
ratio metrics built from them.  ``metric_query`` turns a request -- dimension
names, metric names, an optional filter -- into one plan:

1. keep one fact row per key and apply the filter on fact columns,
2. sum the base measures at the grain of the join keys and the requested date
   grain (aggregation pushed below the dimension joins),
3. inner-join every dimension of the model (facts missing a side drop out,
   exactly as in the flat view), and
4. group by the requested dimensions and compute ratios of sums.

Ratios are never averages of per-row ratios.  Private measures feed ratios
but cannot be selected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from marquee.functions.numeric import exact, ratio


@dataclass(frozen=True)
class Dimension:
    name: str
    table: str  # "fact", "date", or a dimension table name
    expr: Callable[[], Column]
    synonyms: tuple[str, ...] = ()
    sources: tuple[str, ...] = ()  # fact columns the expression reads (date and fact dimensions)


@dataclass(frozen=True)
class Measure:
    name: str
    column: str
    out_type: object
    private: bool = False
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Ratio:
    name: str
    compute: Callable[[], Column]
    needs: tuple[str, ...]
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class MetricModel:
    name: str
    fact_key: str
    joins: dict[str, tuple[str, tuple[str, ...]]]  # table -> (join key on the fact, columns)
    dimensions: tuple[Dimension, ...]
    measures: tuple[Measure, ...]
    ratios: tuple[Ratio, ...] = field(default_factory=tuple)

    def _lookup(self, name: str, items) -> object | None:
        wanted = name.strip().lower()
        for item in items:
            if item.name == wanted or wanted in item.synonyms:
                return item
        return None

    def dimension(self, name: str) -> Dimension:
        found = self._lookup(name, self.dimensions)
        if found is None:
            raise ValueError(f"unknown dimension {name!r} in model {self.name}")
        return found

    def metric(self, name: str) -> Measure | Ratio:
        found = self._lookup(name, self.measures) or self._lookup(name, self.ratios)
        if found is None:
            raise ValueError(f"unknown metric {name!r} in model {self.name}")
        if isinstance(found, Measure) and found.private:
            raise ValueError(f"metric {name!r} is private in model {self.name}")
        return found


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


CAMPAIGN_MODEL = MetricModel(
    name="campaign_performance",
    fact_key="perf_id",
    joins={
        "campaign": ("campaign_id", ("campaign_name", "objective", "budget", "start_date", "end_date")),
        "client": ("client_id", ("client_name", "vertical", "tier")),
        "channel": ("channel_id", ("channel_name", "channel_type")),
    },
    dimensions=(
        Dimension("perf_date", "date", _c("perf_date"), ("date", "day"), ("perf_date",)),
        Dimension("perf_month", "date", lambda: F.trunc("perf_date", "month"), ("month",), ("perf_date",)),
        Dimension("perf_quarter", "date", lambda: F.trunc("perf_date", "quarter"), ("quarter",), ("perf_date",)),
        Dimension("perf_year", "date", lambda: F.year("perf_date").cast(IntegerType()), ("year",), ("perf_date",)),
        Dimension("campaign_name", "campaign", _c("campaign_name"), ("campaign",)),
        Dimension("objective", "campaign", _c("objective"), ("campaign objective", "goal")),
        Dimension("budget", "campaign", _c("budget"), ("campaign budget",)),
        Dimension("start_date", "campaign", _c("start_date"), ("flight start",)),
        Dimension("end_date", "campaign", _c("end_date"), ("flight end",)),
        Dimension("client_name", "client", _c("client_name"), ("client", "advertiser")),
        Dimension("vertical", "client", _c("vertical"), ("industry",)),
        Dimension("tier", "client", _c("tier"), ("client tier",)),
        Dimension("channel_name", "channel", _c("channel_name"), ("channel",)),
        Dimension("channel_type", "channel", _c("channel_type"), ("media type",)),
    ),
    measures=(
        Measure("impressions", "impressions", LongType(), synonyms=("views",)),
        Measure("clicks", "clicks", LongType()),
        Measure("conversions", "conversions", LongType(), synonyms=("sales",)),
        Measure("spend", "spend", DecimalType(22, 2), synonyms=("cost", "media spend")),
        Measure("revenue", "revenue", DecimalType(24, 2), synonyms=("sales revenue",)),
        Measure("budget_allocation", "daily_budget_allocation", DecimalType(22, 2), private=True),
    ),
    ratios=(
        Ratio("roas", lambda: ratio(F.col("revenue"), F.col("spend"), 2), ("revenue", "spend"), ("return on ad spend",)),
        Ratio(
            "ctr",
            lambda: ratio(exact("clicks"), exact("impressions"), 3, times=100),
            ("clicks", "impressions"),
            ("click-through rate", "click through rate"),
        ),
        Ratio(
            "cpm",
            lambda: ratio(F.col("spend"), exact("impressions"), 2, times=1000),
            ("spend", "impressions"),
            ("cost per mille", "cost per thousand"),
        ),
        Ratio("cpc", lambda: ratio(F.col("spend"), exact("clicks"), 2), ("spend", "clicks"), ("cost per click",)),
        Ratio(
            "cvr",
            lambda: ratio(exact("conversions"), exact("clicks"), 2, times=100),
            ("conversions", "clicks"),
            ("conversion rate",),
        ),
        Ratio(
            "utilization",
            lambda: ratio(F.col("spend"), F.col("budget_allocation"), 1, times=100),
            ("spend", "budget_allocation"),
            ("budget utilization", "pacing"),
        ),
    ),
)

ORDERS_MODEL = MetricModel(
    name="orders",
    fact_key="order_id",
    joins={},
    dimensions=(
        Dimension("region", "fact", _c("region"), ("sales region",), ("region",)),
        Dimension("order_date", "date", _c("order_date"), ("date",), ("order_date",)),
        Dimension("order_month", "date", lambda: F.trunc("order_date", "month"), ("month",), ("order_date",)),
    ),
    measures=(
        Measure("total_revenue", "amount", DecimalType(22, 2), synonyms=("revenue", "sales")),
        Measure("order_count", "__one", LongType(), synonyms=("orders", "number of orders")),
    ),
)


def metric_query(
    model: MetricModel,
    facts: DataFrame,
    dims_tables: dict[str, DataFrame],
    dimensions: list[str],
    metrics: list[str],
    where: Column | None = None,
    dedup: bool = True,
) -> DataFrame:
    """Answer a declared-metric request; names may be synonyms.

    ``dims_tables`` maps each joined table of the model to its DataFrame;
    ``where`` filters fact columns (including the fact date) before aggregation.
    """
    dims = [model.dimension(d) for d in dimensions]
    wanted = [model.metric(m) for m in metrics]
    needed: dict[str, Measure] = {}
    by_name = {m.name: m for m in model.measures}
    for metric in wanted:
        for need in (metric.needs if isinstance(metric, Ratio) else (metric.name,)):
            needed[need] = by_name[need]

    f = facts
    if where is not None:
        f = f.where(where)
    if "__one" in {m.column for m in needed.values()}:
        f = f.withColumn("__one", F.lit(1))
    keys = [key for key, _ in model.joins.values()]
    base_cols = [m.column for m in needed.values()]
    date_dims = [d for d in dims if d.table == "date"]
    fact_dims = [d for d in dims if d.table == "fact"]
    if dedup:
        sources = [c for d in date_dims + fact_dims for c in d.sources]
        f = f.select(*dict.fromkeys([model.fact_key, *keys, *base_cols, *sources]))
        f = f.dropDuplicates([model.fact_key])
    grain_cols = [d.expr().alias(d.name) for d in date_dims + fact_dims]
    grain = f.groupBy(*keys, *grain_cols).agg(*[F.sum(m.column).alias(m.name) for m in needed.values()])
    for table, (key, cols) in model.joins.items():
        dim_df = dims_tables[table].select(key, *cols)
        if table == "channel":
            dim_df = F.broadcast(dim_df)
        grain = grain.join(dim_df, key)
    out = grain.groupBy(*[F.col(d.name) if d.table in ("date", "fact") else d.expr().alias(d.name) for d in dims]).agg(
        *[F.sum(m.name).alias(m.name) for m in needed.values()]
    )
    cols = [F.col(d.name) for d in dims]
    for metric in wanted:
        if isinstance(metric, Measure):
            cols.append(F.col(metric.name).cast(metric.out_type).alias(metric.name))
        else:
            cols.append(metric.compute().alias(metric.name))
    return out.select(*cols)


BASE_METRICS = ["impressions", "clicks", "conversions", "spend", "revenue"]
EFFICIENCY_METRICS = ["roas", "ctr", "cpm", "cpc", "cvr", "utilization"]


def campaign_metrics(
    facts: DataFrame,
    campaigns: DataFrame,
    clients: DataFrame,
    channels: DataFrame,
    dimensions: list[str],
    metrics: list[str],
    where: Column | None = None,
) -> DataFrame:
    """``metric_query`` over the campaign star."""
    tables = {"campaign": campaigns, "client": clients, "channel": channels}
    return metric_query(CAMPAIGN_MODEL, facts, tables, dimensions, metrics, where)


def efficiency_metrics(facts: DataFrame, campaigns: DataFrame, clients: DataFrame, channels: DataFrame) -> DataFrame:
    """ROAS, CTR, CPM, CPC, CVR and utilization per channel and month."""
    return campaign_metrics(facts, campaigns, clients, channels, ["channel_name", "perf_month"], EFFICIENCY_METRICS)


def revenue_by_region(orders: DataFrame) -> DataFrame:
    """Revenue and order count per region, largest first (the orders model)."""
    out = metric_query(ORDERS_MODEL, orders, {}, ["region"], ["total_revenue", "order_count"])
    return out.orderBy(F.col("total_revenue").desc(), "region")


def declared_names(model: MetricModel) -> list[str]:
    """Every name (and synonym) the model declares for dimensions, measures and ratios."""
    names: list[str] = []
    for item in (*model.dimensions, *model.measures, *model.ratios):
        names.append(item.name)
        names.extend(item.synonyms)
        if isinstance(item, Measure):
            names.append(item.column)
    return sorted(set(names))
