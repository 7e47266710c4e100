"""Figures of the steps of a finished plan."""

from __future__ import annotations

INNER = {"AdaptiveSparkPlanExec": "executedPlan", "ShuffleQueryStageExec": "plan", "BroadcastQueryStageExec": "plan", "ResultQueryStageExec": "plan"}


def largest_metric(node, name: str) -> int:
    """The largest value of a metric over all steps."""
    inner = INNER.get(node.getClass().getSimpleName())
    below = [getattr(node, inner)()] if inner else [node.children().apply(i) for i in range(node.children().size())]
    metric = node.metrics().get(name)
    return max([metric.get().value() if metric.isDefined() else 0, *(largest_metric(n, name) for n in below)])
