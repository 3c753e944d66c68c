"""Search structures over a small side input, built once and shipped to every task."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

from eventide.workers import ship_by_value

ship_by_value(__name__)

#: Stands between lines; no UTF-8 text holds this byte.
_BREAK = b"\xff"
#: Points in a leaf of the tree, all compared at once.
LEAF = 16
#: Kilometres per degree of latitude.
KM_PER_DEGREE = 110.25
_NOBODY = np.iinfo(np.int64).max


class Substrings:
    """A suffix array over lines of text: all places in them, in the order of the bytes from there on.

    Whether some line holds a string is then a bisection, so a lookup takes a number of steps that grows
    with the logarithm of the text.
    """

    def __init__(self, lines: list[bytes]) -> None:
        self.text = _BREAK.join(lines) + _BREAK if lines else b""
        rank = np.unique(np.frombuffer(self.text, np.uint8), return_inverse=True)[1] + 1
        sorted_by, longest = 1, max(map(len, lines), default=0)
        while sorted_by < longest and rank.max() < len(rank):
            following = np.zeros_like(rank)
            following[:-sorted_by] = rank[sorted_by:]
            rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)[1] + 1
            sorted_by *= 2
        self.places = np.argsort(rank, kind="stable").astype(np.int32)

    def __contains__(self, wanted: bytes) -> bool:
        size = len(wanted)
        at = bisect_left(self.places, wanted, key=lambda place: self.text[place:place + size])
        return at < len(self.places) and self.text[self.places[at]:self.places[at] + size] == wanted


class Points:
    """A balanced search tree over points, held in flat arrays.

    Each stretch of the arrays is halved at the median of longitude and latitude in turn, which ``split`` holds at
    the middle place. Batches of queries descend together and enter a half only where it can hold a nearer point.
    """

    def __init__(self, ids: np.ndarray, lon: np.ndarray, lat: np.ndarray) -> None:
        order, waiting = np.arange(len(ids)), [(0, len(ids), 0)]
        self.split = np.zeros(len(ids))
        while waiting:
            low, high, axis = waiting.pop()
            if high - low > LEAF:
                middle, own = (low + high) // 2, order[low:high]
                order[low:high] = own[np.argpartition((lon, lat)[axis][own], middle - low)]
                self.split[middle] = (lon, lat)[axis][order[middle]]
                waiting += [(low, middle, 1 - axis), (middle, high, 1 - axis)]
        self.ids, self.lon, self.lat = ids[order].astype(np.int64), lon[order], lat[order]

    def nearest(self, lon: np.ndarray, lat: np.ndarray, narrowing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and distance in km of the point nearest to each query; the smaller id wins ties.

        ``narrowing`` is the cosine of each query's latitude. Differences of coordinates are taken in single precision, the
        rest in double. Without a point, or for a query without a place, the distance is infinite.
        """
        best, who = np.full(len(lon), np.inf), np.full(len(lon), _NOBODY)
        waiting = [(0, len(self.ids), 0, np.arange(len(lon)), np.zeros(len(lon)))]
        while waiting:
            low, high, axis, rows, bound = waiting.pop()
            rows = rows[bound <= best[rows]]
            if not len(rows) or low == high:
                continue
            if high - low > LEAF:
                middle = (low + high) // 2
                gap = (lon, lat)[axis][rows].astype(np.float64) - self.split[middle]
                # A little less than the true distance to the other half, so that rounding can't hide a tie.
                beyond = np.abs(gap) * (KM_PER_DEGREE * (1 - 1e-6)) * (1 if axis else np.abs(narrowing[rows]))
                below, here = gap < 0, np.zeros(len(rows))
                for half, own in (((low, middle), ~below), ((middle, high), below)):
                    waiting.append((*half, 1 - axis, rows[own], beyond[own]))
                for half, own in (((low, middle), below), ((middle, high), ~below)):
                    waiting.append((*half, 1 - axis, rows[own], here[own]))
                continue
            up = (lat[rows, None] - self.lat[low:high]).astype(np.float64)
            across = (lon[rows, None] - self.lon[low:high]).astype(np.float64) * narrowing[rows, None]
            km = KM_PER_DEGREE * np.sqrt(up * up + across * across)
            least = km.min(axis=1)
            first = np.where(km == least[:, None], self.ids[low:high], _NOBODY).min(axis=1)
            nearer = (least < best[rows]) | (least == best[rows]) & (first < who[rows])
            best[rows[nearer]], who[rows[nearer]] = least[nearer], first[nearer]
        return who, best
