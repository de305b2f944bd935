"""A navigable small-world graph over one shard of unit vectors, built and searched in numpy batches.

Layer 0 holds every vector, each layer above a sixteenth of the one below. As
the vectors come in random order, a layer is simply the first rows of the one
below it. A search walks from the top layer down, and in each layer keeps the
best vectors seen so far in a beam and expands them until none is left to
expand. All queries of a batch take their steps together.

A lone vector beside dense groups can lie where a narrow beam never arrives.
Each row can therefore be reached from the first one, and each graph is searched
for a quarter of its own rows, with queries made for them; its beam is as wide
as that takes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LINKS = 16
BUILD_BEAM = 48
BATCH = 512
#: Beam entries that a step expands for each query.
EXPAND = 4
#: Width of the beam that every search begins with, unless a graph's audit asks for more.
BEAM = 64


class Graph(NamedTuple):
    """Unit vectors, each layer's table of neighbours from the bottom up, and the width of beam that searches begin with.

    Unused places among the neighbours hold the number of rows.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]
    width: int = BEAM


def _beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest rows found for each query and their cosines, best first; ``len(links)`` where there are fewer."""
    none, every = len(links), np.arange(len(queries))
    ids = np.full((len(queries), width), none, np.int32)
    near = np.full(ids.shape, -np.inf, "f4")
    ids[:, 0], near[:, 0] = start, np.einsum("qd,qd->q", queries, vectors[start])
    ahead = near.copy()  # the cosines of rows that are still to be expanded
    seen = np.zeros((len(queries), none + 1), bool)
    seen[every, start] = seen[:, none] = True
    neighbours = np.vstack([links, np.full_like(links[:1], none)])
    going = every
    while len(going):
        best = np.argpartition(-ahead[going], min(EXPAND, width) - 1, axis=1)[:, :EXPAND]
        at = going[:, None], best
        nodes = np.where(ahead[at] > -np.inf, ids[at], none)
        ahead[at] = -np.inf
        alive = (nodes < none).any(1)
        going, nodes = going[alive], nodes[alive]
        around = neighbours[nodes].reshape(len(going), nodes.shape[1] * links.shape[1])
        around.sort(1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = none
        query, place = np.nonzero(~seen[going[:, None], around])
        rows, query_row = around[query, place], going[query]
        seen[query_row, rows] = True
        cosines = np.einsum("nd,nd->n", queries[query_row], vectors[rows])
        # Only rows nearer than the last one of a full beam can enter it.
        enters = cosines > near[going].min(1)[query]
        query, rows, cosines = query[enters], rows[enters], cosines[enters]
        counts = np.bincount(query, minlength=len(going))
        place = np.arange(len(query)) - np.repeat(counts.cumsum() - counts, counts)
        more = np.full((len(going), counts.max(initial=0)), none, np.int32)
        more_near = np.full(more.shape, -np.inf, "f4")
        more[query, place], more_near[query, place] = rows, cosines
        changed = counts > 0
        grown, more, more_near = going[changed], more[changed], more_near[changed]
        all_near = np.hstack([near[grown], more_near])
        top = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        near[grown] = np.take_along_axis(all_near, top, 1)
        ids[grown] = np.take_along_axis(np.hstack([ids[grown], more]), top, 1)
        ahead[grown] = np.take_along_axis(np.hstack([ahead[grown], more_near]), top, 1)
    ids[near == -np.inf] = none
    order = np.argsort(-near, axis=1)
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def _entry(vectors: np.ndarray, upper: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where each query enters the layer below ``upper`` (layers from the bottom up)."""
    start = np.zeros(len(queries), int)
    for links in reversed(upper):
        start = _beam(vectors, links, queries, start, 4)[0][:, 0]
    return start


def _spread(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, links: int, none: int) -> np.ndarray:
    """Up to ``links`` of the candidates ``ids``: each nearer to its row than to any candidate chosen before it."""
    order = np.argsort(-near, axis=1)
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    found = vectors[np.minimum(ids, none - 1)]
    between = found @ found.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        blocked = (chosen[:, :i] & (between[:, i, :i] >= near[:, i, None])).any(1)
        chosen[:, i] = (near[:, i] > -np.inf) & ~blocked & (chosen.sum(1) < links)
    place = np.argsort(~chosen, axis=1, kind="stable")[:, :links]
    return np.where(np.take_along_axis(chosen, place, 1), np.take_along_axis(ids, place, 1), none)


def build(vectors: np.ndarray) -> Graph:
    """The graph of unit ``vectors``, which must come in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, 2 * LINKS), size, np.int32)
        done = 1
        while done < size:
            # Rows that are added together are compared with each other directly.
            rows = np.arange(done, min(size, 2 * done, done + BATCH))
            queries = vectors[rows]
            start = _entry(vectors, layers, queries)
            ids, near = _beam(vectors, links, queries, np.where(start < done, start, 0), BUILD_BEAM)
            together = queries @ queries.T
            np.fill_diagonal(together, -np.inf)
            best = np.argsort(-together, axis=1)[:, :LINKS]
            ids = np.hstack([ids, rows[best]])
            near = np.hstack([near, np.take_along_axis(together, best, 1)])
            links[rows] = np.pad(_spread(vectors, ids, near, LINKS, size), ((0, 0), (0, LINKS)), constant_values=size)
            _link_back(vectors, links, rows)
            done = rows[-1] + 1
        layers.insert(0, _reachable(vectors, links))
    return Graph(vectors, layers)


def _link_back(vectors: np.ndarray, links: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows`` to the neighbours of the rows they chose."""
    none = len(links)
    to, new = links[rows].ravel(), np.repeat(rows, links.shape[1])
    to, new = to[to < none], new[to < none]
    near = np.einsum("nd,nd->n", vectors[to], vectors[new])
    order = np.lexsort((-near, to))
    to, new = to[order], new[order]
    targets, first, counts = np.unique(to, return_index=True, return_counts=True)
    rank = np.arange(len(to)) - np.repeat(first, counts)
    more = np.full((len(targets), 2 * LINKS), none)
    fits = rank < more.shape[1]
    more[np.repeat(np.arange(len(targets)), counts)[fits], rank[fits]] = new[fits]
    for part in range(0, len(targets), BATCH):
        own = targets[part : part + BATCH]
        ids = np.hstack([links[own], more[part : part + BATCH]])
        ids.sort(1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = none
        cosines = np.einsum("nd,nkd->nk", vectors[own], vectors[np.minimum(ids, none - 1)])
        links[own] = _spread(vectors, ids, np.where(ids < none, cosines, -np.inf), links.shape[1], none)


def _reachable(vectors: np.ndarray, links: np.ndarray) -> np.ndarray:
    """``links`` with one more place for each row, used so that a path leads from the first row to every other.

    Rows choose neighbours that are spread out and may all drop the same lone
    vector, which no beam would find then. It is linked from the nearest row that
    has its place free.
    """
    none = len(links)
    links = np.pad(links, ((0, 0), (0, 1)), constant_values=none)
    reached, ahead = np.zeros(none + 1, bool), np.array([0])
    reached[none] = True
    while not reached.all():
        while len(ahead):
            reached[ahead] = True
            ahead = np.unique(links[ahead])
            ahead = ahead[~reached[ahead]]
        lost = np.flatnonzero(~reached)[:1]
        if len(lost):
            free = np.flatnonzero(reached[:none] & (links[:, -1] == none))
            links[free[np.argmax(vectors[free] @ vectors[lost[0]])], -1] = lost[0]
            ahead = lost
    return links


def _exact(graph: Graph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(queries @ graph.vectors.T >= least)


def widened(graph: Graph, least: float, recall: float = 0.98) -> Graph:
    """``graph`` with a beam that finds ``recall`` of its rows, and of those that have no other row near.

    Every fourth row is looked for with a query whose cosine with it is
    ``least``, in a random direction, so each search has an answer that is known.
    """
    vectors, width = graph.vectors, graph.width
    aside = np.random.default_rng(0).normal(size=vectors.shape).astype("f4")
    aside -= np.einsum("nd,nd->n", aside, vectors)[:, None] * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-30)
    queries = least * vectors + (1 - least**2) ** 0.5 * aside
    rows = np.arange(0, len(vectors), 4)
    found, others = np.zeros((2, len(vectors)), bool)
    audited = rows
    while width == BEAM or 2 * LINKS * width < len(vectors):
        for q, r in close_pairs(graph._replace(width=width), queries[rows], least - 1e-5, recall=0):
            found[rows[q[r == rows[q]]]] = True
            others[rows[q[r != rows[q]]]] = True
        lone = audited[~others[audited]]
        if found[audited].mean() >= recall and found[lone].sum() >= recall * len(lone):
            break
        rows, width = audited[~(found & others)[audited]], 2 * width
    return graph._replace(width=width)


def close_pairs(graph: Graph, queries: np.ndarray, least: float, recall: float = 0.98) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query row, graph row) with a cosine of at least ``least``, in batches of queries.

    The beam is doubled for queries that fill it with matches, and for a whole
    batch whose audit fails: every 16th query is also compared with all rows,
    and ``recall`` of its matches must have been found. A beam of the first width
    is always tried; once a wider one would look at as many rows as there are,
    comparing with all of them costs less and is exact.
    """
    for part in range(0, len(queries), BATCH // 2):
        batch = queries[part : part + BATCH // 2]
        left, beam = np.arange(len(batch)), graph.width
        audited, rows = _exact(graph, batch[::16], least)
        truth = np.bincount(audited, minlength=len(batch[::16]))
        start = _entry(graph.vectors, graph.layers[1:], batch)
        while len(left):
            if beam > BEAM and 2 * LINKS * beam >= len(graph.vectors):
                q, r = _exact(graph, batch[left], least)
                yield part + left[q], r
                break
            ids, near = _beam(graph.vectors, graph.layers[0], batch[left], start[left], beam)
            hits = near >= least
            checked = left % 16 == 0
            if hits[checked].sum() < recall * truth[left[checked] // 16].clip(max=beam).sum():
                beam *= 2
                continue
            done = ~hits[:, -1]
            q, at = np.nonzero(hits & done[:, None])
            yield part + left[q], ids[q, at]
            left, beam = left[~done], 2 * beam


def linked_pairs(ours: Graph, theirs: Graph, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``ours``, row of ``theirs``) that a search from either side finds, each once, in batches.

    What was found is held as one bit for each possible pair.
    """
    found = np.zeros((len(ours.vectors), -(-len(theirs.vectors) // 8)), np.uint8)

    def note(a: np.ndarray, b: np.ndarray) -> None:
        np.bitwise_or.at(found.reshape(-1), a * found.shape[1] + b // 8, np.uint8(128) >> (b % 8).astype(np.uint8))

    for a, b in close_pairs(theirs, ours.vectors, least):
        note(a, b)
        if ours is theirs:
            note(b, a)
    if ours is not theirs:
        for b, a in close_pairs(ours, theirs.vectors, least):
            note(a, b)
    for part in range(0, len(found), BATCH // 2):
        a, b = np.nonzero(np.unpackbits(found[part : part + BATCH // 2], axis=1))
        yield part + a, b
