"""Cover trees and a dual-tree traversal that finds all pairs meeting a cosine similarity threshold.

Distances are Euclidean distances between unit vectors, so a cosine ``c`` corresponds to ``sqrt(2 - 2c)``. Each level
covers the points with balls of half the radius of the level above, and a ball shares its centre with its first child
(Beygelzimer, Kakade and Langford 2006). Levels at which a ball does not split are skipped.
"""

import math
from collections.abc import Iterator

import numpy as np

from tallyweir.llm.batches import sizes_to_offsets, chunk_ranges, concat_ranges

# In high dimensions, unrelated vectors are about 1.4 apart, so balls with a larger radius could never be pruned.
TOP_RADIUS = 0.5
# Pad bounds by more than the floating-point error of a distance, so only a pair's own cosine decides whether it links.
EPSILON = 1e-5

_ROW_BATCH_SIZE = 256
_MAX_CELLS_PER_BATCH = 1 << 20


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, preserving cosines while keeping squares finite."""
    vectors = vectors.astype(np.float64, copy=False)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


class CoverTree:
    """An array-backed cover tree, with points in depth-first order and nodes in breadth-first order from the root.

    A node covers ``size`` consecutive points starting at index ``first``. That point is its centre, and the others lie
    within ``radius`` of it. Its ``n_children`` children are stored after those of all preceding nodes. A leaf holds a
    single point.
    """

    def __init__(
        self,
        points: np.ndarray,
        first: np.ndarray,
        size: np.ndarray,
        radius: np.ndarray,
        n_children: np.ndarray,
    ):
        self.points = points
        self.first = first
        self.size = size
        self.radius = radius
        self.n_children = n_children
        self.first_child = sizes_to_offsets(n_children)[:-1] + 1
        self.squares = np.einsum("ij,ij->i", points, points)

    def top_level(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the root's children (or the root if it is a leaf) and their centres as float32 unit vectors."""
        nodes = (
            np.arange(1, self.n_children[0] + 1)
            if self.n_children[0]
            else np.zeros(1, int)
        )
        centres = self.first[nodes]
        return nodes, (
            self.points[centres] / np.sqrt(self.squares[centres, None])
        ).astype(np.float32)


def build_cover_tree(vectors: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a tree from one or more finite, nonzero vectors and return it with each point's row in ``vectors``."""
    vectors = rescale_vectors(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    order = np.arange(len(unit_vectors))
    nodes = [(0, len(unit_vectors))]
    radii = []
    n_children = []
    for start, size in nodes:
        members = order[start : start + size].copy()
        radius = (
            float(
                cosine_to_distance(
                    (unit_vectors[members] @ unit_vectors[members[0]]).min()
                )
            )
            if size > 1
            else 0.0
        )
        balls = _split_into_balls(unit_vectors[members], radius) if size > 1 else []
        radii.append(radius)
        n_children.append(len(balls))
        for ball in balls:
            order[start : start + len(ball)] = members[ball]
            nodes.append((start, len(ball)))
            start += len(ball)
    starts, sizes = np.array(nodes).T
    return (
        CoverTree(vectors[order], starts, sizes, np.array(radii), np.array(n_children)),
        order,
    )


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs that cover, exactly once, every cross-tree point pair with a cosine of at least ``min_cosine``.

    A node pair is pruned if its centres are too far apart for any of its points to link, and yielded whole if they are
    close enough for all of them to link. Otherwise the node with the larger radius is expanded into its children.
    """
    max_distance = cosine_to_distance(min_cosine)
    batch_size = max(1, _MAX_CELLS_PER_BATCH // left.points.shape[1])

    def visit(
        left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        p = left.first[left_nodes]
        q = right.first[right_nodes]
        cosine = np.einsum("ij,ij->i", left.points[p], right.points[q]) / np.sqrt(
            left.squares[p] * right.squares[q]
        )
        distance = cosine_to_distance(cosine)
        margin = left.radius[left_nodes] + right.radius[right_nodes] + EPSILON
        can_split_left = left.size[left_nodes] > 1
        can_split_right = right.size[right_nodes] > 1
        can_split = can_split_left | can_split_right
        is_linked = np.where(
            can_split, distance + margin <= max_distance, cosine >= min_cosine
        )
        yield left_nodes[is_linked], right_nodes[is_linked]

        needs_split = can_split & ~is_linked & (distance - margin <= max_distance)
        split_left = can_split_left & (
            ~can_split_right | (left.radius[left_nodes] >= right.radius[right_nodes])
        )
        for children, paired_nodes in _expand_children(
            left, left_nodes, right_nodes, needs_split & split_left, batch_size
        ):
            yield from visit(children, paired_nodes)
        for children, paired_nodes in _expand_children(
            right, right_nodes, left_nodes, needs_split & ~split_left, batch_size
        ):
            yield from visit(paired_nodes, children)

    for left_nodes, right_nodes in _top_level_candidate_pairs(
        left, right, max_distance
    ):
        for start in range(0, len(left_nodes), batch_size):
            yield from visit(
                left_nodes[start : start + batch_size],
                right_nodes[start : start + batch_size],
            )


def _split_into_balls(unit_vectors: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily cover points with balls of the next level below ``radius``, using uncovered points as centres."""
    if radius < 2 * EPSILON:
        return list(np.arange(len(unit_vectors))[:, None])
    child_radius = min(TOP_RADIUS, 2.0 ** math.floor(math.log2(radius - EPSILON)))
    balls = []
    is_uncovered = np.ones(len(unit_vectors), bool)
    while len(candidates := np.flatnonzero(is_uncovered)[:_ROW_BATCH_SIZE]):
        for centre, is_near in zip(
            candidates,
            unit_vectors[candidates] @ unit_vectors.T >= 1 - child_radius**2 / 2,
        ):
            if is_uncovered[centre]:
                balls.append(np.flatnonzero(is_near & is_uncovered))
                is_uncovered[balls[-1]] = False
    return balls


def _top_level_candidate_pairs(
    left: CoverTree, right: CoverTree, max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate top-level node pairs, using matrix products because a root can have thousands of children."""
    (left_nodes, left_directions), (right_nodes, right_directions) = (
        left.top_level(),
        right.top_level(),
    )
    tolerance = 4 * left.points.shape[1] * np.finfo(np.float32).eps
    distance_bound = (
        max_distance
        + left.radius[left_nodes]
        + right.radius[right_nodes].max()
        + EPSILON
    )
    cosine_bound = (1 - distance_bound**2 / 2 - tolerance).astype(np.float32)
    for start in range(0, len(left_nodes), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        is_candidate = (
            left_directions[rows] @ right_directions.T >= cosine_bound[rows, None]
        )
        row, column = np.divmod(np.flatnonzero(is_candidate), len(right_nodes))
        yield left_nodes[rows][row], right_nodes[column]


def _expand_children(
    tree: CoverTree,
    nodes: np.ndarray,
    paired_nodes: np.ndarray,
    mask: np.ndarray,
    batch_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each child of the nodes in ``mask`` with its parent's paired node, in batches of about ``batch_size``."""
    nodes = nodes[mask]
    paired_nodes = paired_nodes[mask]
    counts = tree.n_children[nodes]
    for start, stop in chunk_ranges(counts, batch_size):
        batch = slice(start, stop)
        yield concat_ranges(tree.first_child[nodes[batch]], counts[batch]), np.repeat(
            paired_nodes[batch], counts[batch]
        )
