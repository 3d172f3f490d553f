"""Exact search for the largest inner products of sparse texts with a query, in a ball tree.

A text's vector has a whole number for each of its terms; a query weighs terms by
whole numbers. Each node of the tree is a ball around a group of texts: their mean
and the distance of the farthest. No text in a ball scores more than the mean does
plus the query's length times that distance, so a group whose bound lies below the
lowest score still wanted is never opened. Bounds are rounded up; the texts of the
opened leaves are scored in integers, so the results are exact.
"""

from __future__ import annotations

import numpy as np

from legtrace.llm.words import mix

LEAF = 8
"""Texts of a leaf at most."""

OPENED = 128
"""Nodes opened in one step, those with the highest bounds first."""

AXES = 24
"""Random directions by which groups are split. They decide how tight the balls are, not what is found."""


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first``, ``first + 1`` ... of each range, one range after the other."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


class BallTree:
    """``n`` texts as entries (text, term, value), all values above 0."""

    def __init__(self, n: int, text: np.ndarray, term: np.ndarray, value: np.ndarray):
        self.depth = max(0, int(np.ceil(np.log2(max(n, 1) / LEAF))))
        self.order = self._arrange(n, text, term, value)
        place = np.empty(n, np.int64)
        place[self.order] = np.arange(n)
        place = place[text]
        by_text = np.argsort(place, kind="stable")
        self.term, self.value = term[by_text], value[by_text]
        self.starts = np.searchsorted(place[by_text], np.arange(n + 1))

        by_term = np.lexsort((place, term))
        place, term, value = place[by_term], term[by_term], value[by_term].astype(float)
        length = np.bincount(place, value ** 2, n)
        slack = 1e-12 * length.max(initial=0)  # far above the rounding error of the sums below
        edges, terms, nodes, means, radii = np.array([0, n]), [], [], [], []
        self.edges = edges
        for level in range(self.depth + 1):
            if level:
                edges = np.sort(np.concatenate([edges, (edges[:-1] + edges[1:]) // 2]))
            size = np.diff(edges)
            of = np.repeat(np.arange(len(size)), size)
            node = of[place]
            first = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (node[1:] != node[:-1])]) if len(term) else np.zeros(0, np.int64)
            mean = np.add.reduceat(value, first) / size[node[first]] if len(first) else np.zeros(0)
            near = np.bincount(place, value * np.repeat(mean, np.diff(np.r_[first, len(term)])), n)
            square = length - 2 * near + np.bincount(node[first], mean ** 2, len(size))[of]
            radius = np.zeros(len(size))
            np.maximum.at(radius, of, square)
            terms.append(term[first])
            nodes.append(node[first] + (1 << level))  # a node's children are numbered 2 * node and 2 * node + 1
            means.append(mean)
            radii.append(np.sqrt(np.maximum(radius, 0) + slack))
        self.edges = edges
        self.radius = np.concatenate([[0.0], *radii])
        terms, nodes, means = map(np.concatenate, (terms, nodes, means))
        order = np.argsort(terms, kind="stable")
        self.node_term, self.node, self.mean = terms[order], nodes[order], means[order]

    def _arrange(self, n: int, text: np.ndarray, term: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The texts in an order in which every half of a group is alike."""
        sign = mix(term.astype(np.uint64) + np.uint64(1))
        at = np.empty((n, AXES + 1))
        for k in range(AXES):
            at[:, k] = np.bincount(text, np.where(sign >> np.uint64(k) & np.uint64(1), value, -value), n)
        at[:, AXES] = AXES ** 0.5 * np.sqrt(np.bincount(text, value.astype(float) ** 2, n))
        groups = [np.arange(n)]
        for _ in range(self.depth):
            halves = []
            for g in groups:
                own = at[g]
                one = own[np.argmax(((own - own.mean(0)) ** 2).sum(1))]
                other = own[np.argmax(((own - one) ** 2).sum(1))]
                g = g[np.argsort(own @ (other - one), kind="stable")]
                halves += [g[:len(g) // 2], g[len(g) // 2:]]
            groups = halves
        return np.concatenate(groups)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int = 1, weight_of: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(text, score) of every text that may be among the ``k`` with the highest scores of at least ``least``, ties included.

        ``weight_of`` is a zeroed array over all terms that searches share.
        """
        weight_of = np.zeros(int(max(terms.max(initial=0), self.term.max(initial=0))) + 1, np.int64) if weight_of is None else weight_of
        weight_of[terms] = weights
        first, last = np.searchsorted(self.node_term, terms), np.searchsorted(self.node_term, terms, "right")
        at = ranges(first, last - first)
        mean = np.zeros((len(terms), len(self.radius)))
        mean[np.repeat(np.arange(len(terms)), last - first), self.node[at]] = self.mean[at]
        weights = weights.astype(float)

        def bound(nodes: np.ndarray) -> np.ndarray:
            own = mean[:, nodes]  # a term that no text of a ball has adds nothing to any score there
            return (weights @ own + np.sqrt(weights ** 2 @ (own > 0)) * self.radius[nodes]) * (1 + 1e-9) + 1

        texts, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        nodes = np.array([1])
        bounds = bound(nodes)
        leaves = 1 << self.depth
        while len(nodes):
            best = np.argsort(-bounds, kind="stable")
            now, nodes, bounds = nodes[best[:OPENED]], nodes[best[OPENED:]], bounds[best[OPENED:]]
            leaf = now[now >= leaves] - leaves
            if len(leaf):
                text = ranges(self.edges[leaf], self.edges[leaf + 1] - self.edges[leaf])
                size = self.starts[text + 1] - self.starts[text]
                entry = ranges(self.starts[text], size)
                sums = np.r_[0, np.cumsum(weight_of[self.term[entry]] * self.value[entry])]
                end = np.cumsum(size)
                score = sums[end] - sums[end - size]
                keep = score >= least
                texts.append(self.order[text[keep]])
                scores.append(score[keep])
                if sum(map(len, scores)) >= k:
                    found = np.concatenate(scores)
                    least = max(least, int(np.partition(found, -k)[-k]))
                    texts, scores = [np.concatenate(texts)[found >= least]], [found[found >= least]]
            children = (2 * now[now < leaves][:, None] + [0, 1]).reshape(-1)
            nodes, bounds = np.concatenate([nodes, children]), np.concatenate([bounds, bound(children)])
            open_ = bounds >= least
            nodes, bounds = nodes[open_], bounds[open_]
        weight_of[terms] = 0
        return np.concatenate(texts), np.concatenate(scores)
