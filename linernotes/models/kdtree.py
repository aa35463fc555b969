"""The in-task half of the neighbour search: a balanced k-d tree held in flat arrays."""

import sys

import numpy as np
from pyspark import cloudpickle

# Tasks receive this module's functions whole, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_SIZE = 96


def build_tree(points: np.ndarray, depth: int) -> np.ndarray:
    """Halve ``points`` ``depth`` times, always at the median of the widest axis.

    Row ``i`` of the result describes a node: its axis, its cut, then the lower and the upper
    corner of its points' bounding box. Its children are rows ``2i + 1`` and ``2i + 2``.
    """
    tree = np.full((2 ** (depth + 1) - 1, 2 + 2 * points.shape[1]), np.inf)
    tree[:, 0] = 0
    pending = [(0, points)]
    while pending:
        node, inside = pending.pop()
        if len(inside) == 0:
            continue
        tree[node, 2:] = np.concatenate([inside.min(axis=0), inside.max(axis=0)])
        if 2 * node + 1 < len(tree):
            axis = inside.var(axis=0).argmax()
            middle = (len(inside) - 1) // 2
            cut = np.partition(inside[:, axis], middle)[middle]
            tree[node, :2] = axis, cut
            above = inside[:, axis] > cut
            pending += [(2 * node + 1, inside[~above]), (2 * node + 2, inside[above])]
    return tree


def attach_subtrees(
    tree: np.ndarray, subtrees: dict[int, np.ndarray], depth: int
) -> np.ndarray:
    """Deepen ``tree`` by ``depth`` with the subtrees of its leaves, which keep their boxes."""
    deeper = np.full(((len(tree) + 1) * 2**depth - 1, tree.shape[1]), np.inf)
    deeper[:, 0] = 0
    deeper[: len(tree)] = tree
    for leaf, subtree in subtrees.items():
        root = len(tree) // 2 + leaf
        nodes = subtree.reshape(-1, tree.shape[1])
        deeper[root, :2] = nodes[0, :2]
        for width in 2 ** np.arange(1, depth + 1):
            first = (root + 1) * width - 1
            deeper[first : first + width] = nodes[width - 1 : 2 * width - 1]
    return deeper


def find_leaves_in_radius(
    tree: np.ndarray,
    points: np.ndarray,
    radii: np.ndarray,
    root: int = 0,
    are_inside: bool = True,
):
    """Each point's own leaf, and every other whose box comes closer than the point's radius.

    Only leaves under the node ``root`` count; points own one of them if they ``are_inside`` it.
    Returns three arrays with an entry per visit: point, leaf, and whether it is the own leaf.
    """
    low, high = np.hsplit(tree[:, 2:], 2)
    row = np.arange(len(points))
    node = np.full_like(row, root)
    is_own = np.full(len(row), are_inside)
    for _ in range(len(tree).bit_length() - (root + 1).bit_length()):
        at = points[row]
        own_child = (
            2 * node + 1 + (points[row, tree[node, 0].astype(int)] > tree[node, 1])
        )
        visits = []
        for child in (2 * node + 1, 2 * node + 2):
            outside = at - np.clip(at, low[child], high[child])
            stays_own = is_own & (child == own_child)
            enters = stays_own | (
                np.einsum("ij,ij->i", outside, outside) < radii[row] ** 2
            )
            visits.append((row[enters], child[enters], stays_own[enters]))
        row, node, is_own = map(np.concatenate, zip(*visits))
    return row, node - len(tree) // 2, is_own


def find_containing_leaves(tree: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The leaf that each point lies in."""
    row = np.arange(len(points))
    node = np.zeros(len(points), int)
    for _ in range(len(tree).bit_length() - 1):
        node = 2 * node + 1 + (points[row, tree[node, 0].astype(int)] > tree[node, 1])
    return node - len(tree) // 2


def _group_by_leaf(
    rows: np.ndarray, leaves: np.ndarray, leaf_count: int
) -> list[np.ndarray]:
    order = np.argsort(leaves, kind="stable")
    return np.split(
        rows[order], np.searchsorted(leaves[order], np.arange(1, leaf_count))
    )


def _query_knn_matrix(
    points: np.ndarray, queries: np.ndarray, radii: np.ndarray, count: int
):
    """A row per query: its ``count`` closest points, padded with -1, and squared distances."""
    depth = max(0, (len(points) // max(_LEAF_SIZE, 2 * count)).bit_length() - 1)
    tree = build_tree(points, depth)
    residents = _group_by_leaf(
        *find_leaves_in_radius(tree, points, np.zeros(len(points)))[:2], 2**depth
    )
    visitors = _group_by_leaf(
        *find_leaves_in_radius(tree, queries, radii)[:2], 2**depth
    )
    best = np.full((len(queries), count), -1)
    best_squares = np.full((len(queries), count), np.inf)
    for here, asking in zip(residents, visitors):
        if len(here) == 0 or len(asking) == 0:
            continue
        near = points[here] - points[here[0]]
        far = queries[asking] - points[here[0]]
        squares = (
            (near**2).sum(axis=1) - 2 * far @ near.T + (far**2).sum(axis=1)[:, None]
        )
        squares = np.hstack([best_squares[asking], squares])
        names = np.hstack(
            [best[asking], np.broadcast_to(here, (len(asking), len(here)))]
        )
        kept = np.argpartition(squares, count - 1, axis=1)[:, :count]
        best[asking] = np.take_along_axis(names, kept, axis=1)
        best_squares[asking] = np.take_along_axis(squares, kept, axis=1)
    return best, best_squares


def query_knn(
    points: np.ndarray, queries: np.ndarray, radii: np.ndarray, counts: np.ndarray
):
    """The closest points to each query, among the leaves that its radius reaches.

    Queries whose ``counts`` lie within a factor of two are answered together, so one may get more
    points than it asks for. Returns three arrays with an entry per find: query, point, distance.
    """
    finds, classes = [], np.ceil(np.log2(counts))
    for each in np.unique(classes):
        asking = np.flatnonzero(classes == each)
        count = max(1, min(int(counts[asking].max()), len(points)))
        best, squares = _query_knn_matrix(points, queries[asking], radii[asking], count)
        row, column = np.nonzero(best >= 0)
        finds.append(
            (asking[row], best[row, column], np.sqrt(squares[row, column].clip(0)))
        )
    return tuple(map(np.concatenate, zip(*finds)))
