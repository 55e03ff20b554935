"""Sum term scores for many queries, computing shared partial sums only once.

A *node* is a per-document sum of terms and other nodes. The first nodes are the queries. The rest represent term sets
shared by several queries, and are mined greedily, as in common subexpression elimination for linear circuits.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np

from tablegap.llm.batches import positions_in_runs

# Adding one node to another costs as much as adding a term that occurs in this fraction of the documents.
_NODE_COST = 0.05


class SharingGraph(NamedTuple):
    """Evaluation graph in which term t is added to the nodes `readers[first_reader[t] : first_reader[t + 1]]`.

    Each of the `steps` then adds its second node to its first. Steps are in topological order, so a node is fully
    computed before it is read.
    """

    queries: int
    nodes: int
    first_reader: np.ndarray
    readers: np.ndarray
    steps: list[tuple[int, int]]

    def totals(
        self, rows: np.ndarray, terms: np.ndarray, scores: np.ndarray, num_docs: int
    ) -> np.ndarray:
        """Return the query-by-document score matrix, given each term's score in each row that contains it."""
        reader_counts = np.diff(self.first_reader)[terms]
        readers = self.readers[
            np.repeat(self.first_reader[terms], reader_counts)
            + positions_in_runs(reader_counts)
        ]
        accumulators = np.zeros((self.nodes, num_docs), np.int64)
        np.add.at(
            accumulators.ravel(),
            readers * num_docs + np.repeat(rows, reader_counts),
            np.repeat(scores, reader_counts),
        )
        for parent, child in self.steps:
            accumulators[parent] += accumulators[child]
        return accumulators[: self.queries]


class _SharedTermMiner:
    """Factors shared term sets out of query sums. *Operands* are numbered from 0: first terms, then shared sets."""

    def __init__(self, queries: Sequence[Collection[int]], density: np.ndarray):
        self.sums = [set(terms) for terms in queries]
        self.shared_sets = []
        self._cost = density.tolist()
        self._users = [set() for _ in density]
        for query, terms in enumerate(self.sums):
            for term in terms:
                self._users[term].add(query)

    def share_inseparable_terms(self) -> None:
        """Factor out terms that occur in exactly the same queries, where doing so reduces the cost."""
        terms_by_queries = defaultdict(list)
        for term, query_ids in enumerate(self._users):
            terms_by_queries[frozenset(query_ids)].append(term)
        for query_ids, terms in terms_by_queries.items():
            if self._saving(terms, len(query_ids)) > 0:
                self._share(terms, set(query_ids))

    def share_pairs(self) -> None:
        """Greedily pair the most used operand with the one that saves the most, until no pair reduces the cost."""
        # A pair is only worth sharing if it costs more than a node, so one operand must cost more than half a node.
        queue = [
            self._entry(operand)
            for operand, cost in enumerate(self._cost)
            if 2 * cost > _NODE_COST
        ]
        heapify(queue)
        while queue:
            _, operand = entry = heappop(queue)
            if entry != self._entry(operand):
                heappush(queue, self._entry(operand))
                continue
            cooccurrences = Counter(
                chain.from_iterable(self.sums[query] for query in self._users[operand])
            )
            del cooccurrences[operand]
            savings = (
                (self._saving((operand, other), count), other)
                for other, count in cooccurrences.items()
                if count > 1
            )
            saving, partner = max(savings, default=(0, None))
            if saving > 0:
                pair = self._share(
                    (operand, partner), self._users[operand] & self._users[partner]
                )
                heappush(queue, self._entry(operand))
                heappush(queue, self._entry(pair))

    def _entry(self, operand: int) -> tuple[int, int]:
        return -len(self._users[operand]), operand

    def _saving(self, operands: Collection[int], num_queries: int) -> float:
        return (num_queries - 1) * sum(
            self._cost[operand] for operand in operands
        ) - num_queries * _NODE_COST

    def _share(self, operands: Collection[int], query_ids: set[int]) -> int:
        shared_id = len(self._cost)
        self.shared_sets.append(operands)
        self._cost.append(_NODE_COST)
        self._users.append(query_ids)
        for operand in operands:
            self._users[operand] -= query_ids
        for query in query_ids:
            self.sums[query].difference_update(operands)
            self.sums[query].add(shared_id)
        return shared_id


def build_sharing_graph(
    queries: Sequence[Collection[int]], density: np.ndarray
) -> SharingGraph:
    """Build the graph for queries given as term ids, where `density[t]` is the fraction of documents containing term t."""
    miner = _SharedTermMiner(queries, density)
    num_terms = len(density)
    miner.share_inseparable_terms()
    miner.share_pairs()
    topological_order = chain(
        enumerate(miner.shared_sets, len(queries)), enumerate(miner.sums)
    )
    edges = [
        (node, operand) for node, operands in topological_order for operand in operands
    ]
    term_edges = np.array(
        sorted((term, node) for node, term in edges if term < num_terms), np.int64
    ).reshape(-1, 2)
    return SharingGraph(
        queries=len(queries),
        nodes=len(queries) + len(miner.shared_sets),
        first_reader=np.searchsorted(term_edges[:, 0], np.arange(num_terms + 1)),
        readers=term_edges[:, 1].copy(),
        steps=[
            (node, operand - num_terms + len(queries))
            for node, operand in edges
            if operand >= num_terms
        ],
    )
