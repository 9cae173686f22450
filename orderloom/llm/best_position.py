"""Top-k search within one shard using the Best Position Algorithm (Akbarinia, Pacitti and Valduriez, 2007).

Each term's posting list is sorted by descending impact. When a document is read from one list, its postings in the
query's other lists are fetched by random access, which gives its full score and marks those positions as seen. A
list's best position is the end of its contiguous prefix of seen positions. This is at or beyond the last position
read, so the impacts there sum to a tighter upper bound on unseen documents' scores, and the scan resumes from there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from orderloom.llm.tasks import expand_ranges, lengths_to_offsets

# Positions read per list in the first round. The step grows by 25% each round to amortize array operation overhead.
INITIAL_STEP_SIZE = 16


class Ranking(NamedTuple):
    """Documents sorted by descending score, then ascending id. ``floor`` is the minimum qualifying score."""

    doc_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)
    floor: int = 0

    def merged(self, doc_ids: np.ndarray, scores: np.ndarray, k: int) -> Ranking:
        """Merge this ranking with the given documents and return the top ``k``."""
        is_candidate = scores >= self.kth_score(k)
        doc_ids = np.append(self.doc_ids, doc_ids[is_candidate])
        scores = np.append(self.scores, scores[is_candidate])
        top_k = np.lexsort((doc_ids, -scores))[:k]
        return Ranking(doc_ids[top_k], scores[top_k], self.floor)

    def kth_score(self, k: int) -> int:
        """Return the score threshold for the top ``k``, or ``floor`` if fewer than ``k`` documents are ranked."""
        return self.scores[k - 1] if len(self.scores) >= k else self.floor


class ImpactLists:
    """Impact-ordered posting lists for ``n_terms`` terms.

    Built from (document row, term, impact) postings, which must be sorted by row and have positive impacts.
    ``looked_up`` counts the documents scored across all searches.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        n_terms: int,
    ):
        sort_order = np.argsort(
            terms.astype(np.int64) * (impacts.max(initial=0) + 1) - impacts
        )
        self._doc_ids = doc_ids
        self._rows = rows[sort_order]
        self._impacts = impacts[sort_order]
        self._list_offsets = lengths_to_offsets(np.bincount(terms, minlength=n_terms))
        # Forward index for random access: each document's terms and their positions in the posting lists.
        self._entry_offsets = lengths_to_offsets(
            np.bincount(rows, minlength=len(doc_ids))
        )
        self._entry_terms = terms
        self._entry_positions = np.empty_like(sort_order)
        self._entry_positions[sort_order] = np.arange(len(sort_order))
        self.looked_up = 0

    def _look_up(
        self, rows: np.ndarray, is_query_term: np.ndarray, seen: np.ndarray
    ) -> np.ndarray:
        """Score the given documents and mark their positions in the query terms' lists as ``seen``, in place."""
        self.looked_up += len(rows)
        entries, bounds = expand_ranges(
            self._entry_offsets[rows], self._entry_offsets[rows + 1]
        )
        matches = np.flatnonzero(is_query_term[self._entry_terms[entries]])
        positions = self._entry_positions[entries[matches]]
        seen[positions] = True
        return np.add.reduceat(
            self._impacts[positions], np.searchsorted(matches, bounds[:-1])
        )

    def search(
        self,
        terms: np.ndarray,
        k: int,
        ranking: Ranking = Ranking(),
        step: int = INITIAL_STEP_SIZE,
    ) -> Ranking:
        """Return the top ``k`` documents for distinct ``terms``, merging this shard with other shards' ``ranking``.

        An unseen document that ties with the k-th could have a smaller id, so the search terminates early only when
        the upper bound is strictly below that score.
        """
        is_query_term = np.zeros(len(self._list_offsets), bool)
        seen = np.zeros(len(self._rows) + 1, bool)
        is_query_term[terms] = True
        cursors = self._list_offsets[terms]
        ends = self._list_offsets[terms + 1]
        while (is_active := cursors < ends).any():
            cursors = cursors[is_active]
            ends = ends[is_active]
            stops = np.minimum(cursors + step, ends)
            positions, _ = expand_ranges(cursors, stops)
            rows = np.unique(self._rows[positions[~seen[positions]]])
            ranking = ranking.merged(
                self._doc_ids[rows], self._look_up(rows, is_query_term, seen), k
            )
            cursors = _advance_to_unseen(stops, ends, seen)
            step = step + step // 4
            best_positions = cursors[cursors < ends] - 1
            if self._impacts[best_positions].sum() < ranking.kth_score(k):
                break
        return ranking


def _advance_to_unseen(
    cursors: np.ndarray, ends: np.ndarray, seen: np.ndarray
) -> np.ndarray:
    """Advance each cursor in place to the next unseen position, or to the end of its list."""
    window_size = INITIAL_STEP_SIZE
    while len(active := np.flatnonzero((cursors < ends) & seen[cursors])):
        lookahead = np.minimum(
            cursors[active, None] + np.arange(window_size), ends[active, None]
        )
        cursors[active] += np.logical_and.accumulate(
            seen[lookahead] & (lookahead < ends[active, None]), axis=1
        ).sum(axis=1)
        window_size *= 2
    return cursors
