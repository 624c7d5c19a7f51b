"""A small classification tree for tables of numbers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Node:
    """A leaf with a label, or a question: is the column's value at most the limit?"""

    label: int
    column: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def _impurity(labels: np.ndarray) -> float:
    share = labels.mean()
    return len(labels) * share * (1 - share)


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6, smallest: int = 1) -> Node:
    """Split where that lowers the Gini impurity most; ties go to the first column and lowest limit.

    No side of a split has fewer than ``smallest`` rows.
    """
    leaf = Node(int(labels.mean() >= 0.5))
    if depth == 0 or _impurity(labels) == 0:
        return leaf
    best = (_impurity(labels) - 1e-9, -1, 0.0)
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            if min(low.sum(), (~low).sum()) < smallest:
                continue
            best = min(best, (round(_impurity(labels[low]) + _impurity(labels[~low]), 9), column, float(limit)))
    _, column, limit = best
    if column < 0:
        return leaf
    low = rows[:, column] <= limit
    return Node(leaf.label, column, limit, fit_tree(rows[low], labels[low], depth - 1, smallest), fit_tree(rows[~low], labels[~low], depth - 1, smallest))


def classify(tree: Node, row: tuple[float, ...]) -> int:
    while tree.column >= 0:
        tree = tree.low if row[tree.column] <= tree.limit else tree.high
    return tree.label
