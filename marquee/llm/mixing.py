"""Mixing sources to target weights by the cube method.

Every document of a source has the same chance of being taken.  The chances are moved,
a few documents at a time, along directions that keep the source's expected tokens and
documents unchanged, until each is 0 or 1.  Blocks of documents are balanced
independently; each leaves at most two documents undecided, which are balanced again
with those of the other blocks.  The last few documents of a source are a small landing
problem: all ways to round them are tried for the nearest total.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marquee.llm.storage import Workspace

WEIGHTS = (5, 2, 1)
VOLUME = 1.5
MOST_REPEATS = 2
BLOCK_ROWS = 8192
LANDING = 12  # documents of a source that are rounded together at the end
_NEAR = 1e-9


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME) -> dict[str | None, float]:
    """Tokens to take from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``volume``
    times all tokens.  No source gives more than MOST_REPEATS times its own; what is above
    is shared among the others by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    left, out, free = volume * sum(sizes.values()), {}, ordered
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * unit > MOST_REPEATS * sizes[s]]
        if not full:
            return out | {s: weight[s] * unit for s in free}
        out |= {s: float(MOST_REPEATS * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        free = [s for s in free if s not in out]
    return out


def balance(chance: np.ndarray, size: np.ndarray, draws: np.ndarray, held: int = 0) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and their sum weighted by size.

    At most two stay between, besides the last ``held``, which keep their chance.
    """
    out = chance.tolist()
    sizes, luck = size.tolist(), draws.tolist()
    waiting = [i for i, p in enumerate(out) if _NEAR < p < 1 - _NEAR]
    waiting = waiting[: max(0, len(waiting) - held)]
    open_: list[int] = []
    for n, unit in enumerate(waiting):
        open_.append(unit)
        if len(open_) < 3:
            continue
        a, b, c = (sizes[i] for i in open_)
        move = (c - b, a - c, b - a) if a != b or b != c else (1.0, -1.0, 0.0)
        ahead = min((1 - out[i] if u > 0 else out[i]) / abs(u) for i, u in zip(open_, move, strict=True) if u)
        back = min((out[i] if u > 0 else 1 - out[i]) / abs(u) for i, u in zip(open_, move, strict=True) if u)
        step = ahead if luck[n] * (ahead + back) < back else -back
        for i, u in zip(open_, move, strict=True):
            out[i] = min(1.0, max(0.0, out[i] + step * u))
        open_ = [i for i in open_ if _NEAR < out[i] < 1 - _NEAR]
    return np.array([p if _NEAR < p < 1 - _NEAR else round(p) for p in out], float)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the few chances still between 0 and 1.

    Of all ways that keep the number of documents within one of that expected, the one
    whose tokens are nearest to those expected is taken.
    """
    out = chance.copy()
    left = np.flatnonzero((out > 0) & (out < 1))
    ways = np.arange(2 ** len(left))[:, None] >> np.arange(len(left)) & 1
    documents = np.abs(ways.sum(axis=1) - out[left].sum())
    tokens = np.abs(ways @ size[left] - out[left] @ size[left])
    out[left] = ways[np.argmin(np.where(documents <= 1, tokens, np.inf))]
    return out


def _balance_block(seed: int) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows.select(["spread", "size"]), [("spread", "ascending"), ("size", "ascending")]))
        last = rows["blocks"][0].as_py() == 1
        size = rows["size"].to_numpy().astype(float)
        draws = np.random.default_rng([seed, rows["block"][0].as_py(), rows.num_rows]).random(rows.num_rows)
        chance = balance(rows["chance"].to_numpy(), size, draws, LANDING if last else 0)
        if last:
            chance = land(chance, size)
        return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(chance))

    return run


def mix_sources(docs: DataFrame, size: str, seed: int = 7) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (both of the row's source) and ``copies`` (0 to 2 times the row is taken).

    ``size`` names the column of tokens, taken as 0 where null.  Documents of null source
    form a source of their own.  Repeated rows are drawn separately; existing columns named
    like the new ones are replaced.  The same table gives the same mix.  The driver holds
    one total for each source, as it does the weights.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "mixing")
    tokens = F.coalesce(F.col(size), F.lit(0)).cast("long")
    sources = {s: (total, rows) for s, total, rows in docs.groupBy("source").agg(F.sum(tokens), F.count("*")).collect()}
    goal = source_targets({s: total for s, (total, _) in sources.items()})
    plan = []
    for s, (total, rows) in sources.items():
        share = goal[s] / total if total else 0.0
        plan.append((s, total, goal[s], int(share), share - int(share), -(-rows // BLOCK_ROWS)))
    table = spark.createDataFrame(plan, "name string, source_size long, target double, whole int, chance double, blocks long")
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    spread = F.xxhash64("doc_id", tokens)
    rows = (
        docs.select(F.struct(*kept).alias("row"), F.col("source"), tokens.alias("size"), spread.alias("spread"))
        .join(table, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("block", F.pmod("spread", "blocks"))
    )
    parts, level = [], 0
    while True:
        schema = StructType([f if f.name != "chance" else StructField("chance", DoubleType()) for f in rows.schema])
        done = space.save(rows.groupBy("source", "block").applyInArrow(_balance_block(seed + level), schema), f"level{level}")
        parts.append(done.where(F.col("chance").isin(0.0, 1.0)))
        rest = done.where(~F.col("chance").isin(0.0, 1.0))
        open_rows = rest.groupBy("source").agg(F.count("*").alias("open")).collect()
        if not open_rows:
            break
        blocks = spark.createDataFrame([(s, -(-n // BLOCK_ROWS)) for s, n in open_rows], "name string, blocks long")
        rows = (
            rest.drop("blocks").join(blocks, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("block", F.pmod("spread", "blocks")).select(*rows.columns)
        )
        level += 1
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole.select(
        *[F.col("row")[c].alias(c) for c in kept], "source_size", "target",
        (F.col("whole") + F.col("chance")).cast("int").alias("copies"),
    )
