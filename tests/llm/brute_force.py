"""Brute-force reference implementations for testing operators."""

import numpy as np


def find_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the smallest node in its component."""
    component_ids: dict[int, int] = {}
    for root in range(len(adjacency)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += np.flatnonzero(adjacency[node]).tolist()
    return [component_ids[node] for node in range(len(adjacency))]
