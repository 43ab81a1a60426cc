"""In-memory graph algorithms that each task runs on a subgraph of bounded size."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd

_ROWS_PER_FRAME = 10_000


def iter_chunks(
    batches: Iterable[pd.DataFrame], chunk_size: int
) -> Iterator[pd.DataFrame]:
    """Regroup the batches into DataFrames of ``chunk_size`` rows. The last chunk may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        while n_buffered >= chunk_size:
            buffered_df = pd.concat(buffer)
            yield buffered_df.iloc[:chunk_size]
            buffer = [buffered_df.iloc[chunk_size:]]
            n_buffered = n_buffered - chunk_size
    if n_buffered:
        yield pd.concat(buffer)


def name_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each node with the member of its connected component that has the smallest hash (``*_lot`` columns)."""
    endpoints = np.concatenate([edges["src"], edges["dst"]])
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(
        np.concatenate([edges["src_lot"], edges["dst_lot"]])[first_indices]
    )
    nodes = nodes[hash_order]
    src, dst = np.argsort(hash_order)[inverse_indices].reshape(2, -1)

    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "component": nodes[root]})


def find_circles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the nodes on cycles, with their strongly connected component as ``circle``.

    The input edges must be sorted by connected component.
    """
    edges = (
        edge
        for batch in batches
        for edge in batch[["component", "src", "dst"]].to_numpy().tolist()
    )
    scc_members = (
        row
        for _, component_edges in groupby(edges, itemgetter(0))
        for row in _kosaraju_scc(component_edges)
    )
    for rows in batched(scc_members, _ROWS_PER_FRAME):
        yield pd.DataFrame(rows, columns=["node", "circle"])


def _kosaraju_scc(edges: Iterable[list[int]]) -> Iterator[tuple[int, int]]:
    """Run Kosaraju's algorithm: a forward DFS, then a DFS of the reversed graph in reverse postorder."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for _, src, dst in edges:
        successors[src].append(dst)
        predecessors[dst].append(src)
    visited = set()
    postorder = [
        node
        for start in successors
        for node in _dfs_postorder(successors, start, visited)
    ]
    visited.clear()
    for start in reversed(postorder):
        members = list(_dfs_postorder(predecessors, start, visited))
        if len(members) > 1:
            yield from ((member, start) for member in members)


def _dfs_postorder(
    neighbours: dict[int, list[int]], start: int, visited: set[int]
) -> Iterator[int]:
    if start in visited:
        return
    visited.add(start)
    stack = [(start, iter(neighbours.get(start, ())))]
    while stack:
        next_node = next((node for node in stack[-1][1] if node not in visited), None)
        if next_node is None:
            yield stack.pop()[0]
        else:
            visited.add(next_node)
            stack.append((next_node, iter(neighbours.get(next_node, ()))))
