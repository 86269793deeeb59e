"""VA-file: quantize vectors to a few bits per dimension to prune candidate centroids (Weber, Schek, Blott 1998).

All coordinates are integers, so the bounds are exact and never prune a centroid that is nearest or tied for nearest.
"""

from dataclasses import dataclass

import numpy as np

# The inner cells of a dimension cover this many standard deviations on either side of its mean.
_GRID_RANGE_STDDEVS = 3
_BATCH_ROWS = 512


@dataclass(frozen=True)
class Grid:
    """A quantization grid. Cell ``c`` of dimension ``d`` covers the integers in ``[edges[d, c], edges[d, c + 1])``."""

    edges: np.ndarray
    bits: int

    @classmethod
    def covering(
        cls,
        mins: np.ndarray,
        maxs: np.ndarray,
        means: np.ndarray,
        stddevs: np.ndarray,
        bits: int,
    ) -> "Grid":
        """Build equal-width cells around the mean. Only the outermost cells are widened to cover outliers."""
        lower = np.maximum(mins, np.floor(means - _GRID_RANGE_STDDEVS * stddevs))
        upper = np.minimum(maxs, np.ceil(means + _GRID_RANGE_STDDEVS * stddevs)) + 1
        edges = np.rint(np.linspace(lower, upper, 2**bits + 1, axis=1)).astype(np.int64)
        edges = np.clip(edges, mins[:, None], maxs[:, None] + 1)
        edges[:, 0], edges[:, -1] = mins, maxs + 1
        return cls(edges, bits)

    def approximate(self, points: np.ndarray) -> np.ndarray:
        """Quantize each point and bit-pack its cell indices into a row of bytes."""
        cells = [
            np.searchsorted(edges[1:-1], values, side="right")
            for edges, values in zip(self.edges, points.T)
        ]
        cell_bits = np.unpackbits(
            np.array(cells, np.uint8).T[:, :, None],
            axis=2,
            count=self.bits,
            bitorder="little",
        )
        return np.packbits(cell_bits.reshape(len(points), -1), axis=1)

    def cells(self, approximations: np.ndarray) -> np.ndarray:
        """Unpack the cell indices from the output of :meth:`approximate`."""
        cell_bits = np.unpackbits(
            approximations, axis=1, count=len(self.edges) * self.bits
        )
        return cell_bits.reshape(len(approximations), -1, self.bits) @ (
            1 << np.arange(self.bits, dtype=np.uint8)
        )


class DistanceTables:
    """Lookup tables of lower and upper bounds on each dimension's squared-distance contribution, by cell and centroid.

    Relative to the grid centre, the squared distance from x to c is |x|² + Σ c·(c − 2x). The first term is the
    same for all centroids, so the tables omit it, which makes the bounds several times tighter.
    """

    def __init__(self, grid: Grid, centroids: np.ndarray):
        centre = grid.edges[:, grid.edges.shape[1] // 2]
        edges = (grid.edges - centre[:, None])[:, :, None]
        offsets = (centroids - centre).T[:, None, :]
        endpoint_values = [
            offsets * (offsets - 2 * endpoint)
            for endpoint in (edges[:, :-1], edges[:, 1:] - 1)
        ]
        self._grid = grid
        self._bounds = np.stack(
            [np.minimum(*endpoint_values), np.maximum(*endpoint_values)], axis=2
        )

    def intervals(self, approximations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds, each indexed by point and centroid."""
        sums = np.zeros((len(approximations), *self._bounds.shape[2:]), np.int64)
        for table, cells in zip(self._bounds, self._grid.cells(approximations).T):
            sums += table.take(cells, axis=0)
        return sums[:, 0], sums[:, 1]

    def contenders(self, approximations: np.ndarray) -> np.ndarray:
        """Return a mask of each point's candidate centroids: those whose lower bound is at most the lowest upper bound."""
        masks = []
        for start in range(0, len(approximations), _BATCH_ROWS):
            lower, upper = self.intervals(approximations[start : start + _BATCH_ROWS])
            masks.append(lower <= upper.min(axis=1, keepdims=True))
        return np.concatenate(masks)
