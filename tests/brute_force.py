"""Brute-force reference implementations for verifying the operators."""

import numpy as np


def connected_components(nodes, edges) -> set[frozenset]:
    """Return the connected components of a graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def huber_loss(residuals: np.ndarray) -> float:
    """Return the total Huber loss with delta = 1."""
    abs_residuals = np.abs(residuals)
    return np.where(abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5).sum()


def min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Return the Huber loss of the best linear fit, using far more IRLS iterations than convergence requires."""
    coefficients = np.polyfit(x, y, 1)
    for _ in range(2000):
        coefficients = np.polyfit(
            x, y, 1, w=np.maximum(1, np.abs(y - np.polyval(coefficients, x))) ** -0.5
        )
    return huber_loss(y - np.polyval(coefficients, x))
