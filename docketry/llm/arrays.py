"""Small numpy routines that several operators use inside their tasks."""

import numpy as np


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. For short integer arrays this is much faster than unique."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that can't overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def find_component_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Thin out the links ``a[i]``-``b[i]`` without disconnecting anything.

    Returns the linked nodes in order, and for each the smallest node that it is connected to.
    """
    nodes = distinct(np.concatenate([a, b]))
    a = np.searchsorted(nodes, a)
    b = np.searchsorted(nodes, b)
    root = np.arange(len(nodes))
    while (apart := root[a] != root[b]).any():
        a, b = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]
