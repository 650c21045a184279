"""Fitted Spark tree ensembles as plain data: every leaf with the conditions that lead to it."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Condition(NamedTuple):
    """``feature <= threshold`` or, if not ``below``, ``feature > threshold``."""

    feature: int
    below: bool
    threshold: float


class Leaf(NamedTuple):
    """The value that a row gets when all conditions hold, times the weight of the leaf's tree."""

    conditions: tuple[Condition, ...]
    value: float


def leaves(model) -> list[list[Leaf]]:
    """The leaves of each tree of a fitted ensemble over continuous features."""
    found = []
    for tree, weight in zip(model.trees, model.treeWeights):
        open_nodes, own = [(tree._java_obj.rootNode(), ())], []
        while open_nodes:
            node, path = open_nodes.pop()
            if node.subtreeDepth() == 0:
                own.append(Leaf(path, weight * node.prediction()))
                continue
            feature, threshold = node.split().featureIndex(), node.split().threshold()
            open_nodes.append((node.rightChild(), (*path, Condition(feature, False, threshold))))
            open_nodes.append((node.leftChild(), (*path, Condition(feature, True, threshold))))
        found.append(own)
    return found


def holds(conditions: tuple[Condition, ...], features: np.ndarray) -> np.ndarray:
    """Which rows of a feature matrix meet all conditions."""
    out = np.ones(len(features), bool)
    for feature, below, threshold in conditions:
        out &= (features[:, feature] <= threshold) == below
    return out


def margins(trees: list[list[Leaf]], features: np.ndarray) -> np.ndarray:
    """The summed leaf values of every row."""
    out = np.zeros(len(features))
    for leaf in (leaf for tree in trees for leaf in tree):
        out[holds(leaf.conditions, features)] += leaf.value
    return out
