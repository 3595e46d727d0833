"""Fitted decision trees as rules that people can read and tables can be filtered by."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.sources.vectors import VectorLayout


@dataclass
class Rule:
    """One leaf: its condition as text and as a column, and the label it predicts."""
    text: str
    holds: Column
    prediction: str


def _quoted(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sides(split, layout: VectorLayout) -> list[tuple[str, Column]]:
    """The conditions for the left and the right branch of a split."""
    name, _, known = layout.columns[split.featureIndex()]
    column = F.col(f"`{name}`")
    if known is None:
        limit = split.threshold()
        return [(f"{name} <= {limit!r}", column <= limit), (f"{name} > {limit!r}", column > limit)]
    left, right = ([known[int(c)] for c in side] for side in (split.leftCategories(), split.rightCategories()))
    fewer = left if len(left) <= len(right) else right
    sides = [(f"{name} IN ({_quoted(fewer)})", column.isin(fewer)), (f"{name} NOT IN ({_quoted(fewer)})", ~column.isin(fewer))]
    return sides if fewer is left else sides[::-1]


def tree_rules(model: DecisionTreeClassificationModel, layout: VectorLayout) -> list[Rule]:
    """The leaves from left to right. Every row without NULLs satisfies exactly one rule.

    A column that is bounded twice on the way to a leaf keeps both conditions, in the order of the tree.
    """
    def walk(node, path: list[tuple[str, Column]]) -> list[Rule]:
        if node.subtreeDepth() == 0:
            return [Rule(" AND ".join(t for t, _ in path) or "true", reduce(and_, [c for _, c in path], F.lit(True)),
                         layout.labels[int(node.prediction())])]
        left, right = _sides(node.split(), layout)
        return walk(node.leftChild(), [*path, left]) + walk(node.rightChild(), [*path, right])

    return walk(model._java_obj.rootNode(), [])
