"""Task-level scoring for sharded search: score a block of queries against shards of books.

Each query tracks its top-n books, and the n-th score is its pruning threshold (``floor``). Short
queries read only the highest-weight postings of their features, since books in none of these cannot
reach the threshold. Long queries use prefix filtering: they match a book on rare features only,
until the product of the suffix norms is below the threshold. If the threshold is too low for that,
books are pruned with a 16-bit integer upper bound. In each case, the few remaining candidates are
scored exactly. Queries that gain little from pruning fall back to a full scan of the shard, mostly
by matrix multiplication. All strategies return the same hits and exact scores.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Use matrix multiplication for features shared by over this fraction of a task's query-book pairs.
_DENSE_SHARE = 1 / 250
_MAX_DENSE_CELLS = 8_000_000
_WORK_PER_CHUNK = 1_000_000
# For upper bounds, store a feature as a dense row if it occurs in over this fraction of books.
_ROW_SHARE = 1 / 80
_MAX_ROW_CELLS = 24_000_000
_BOOK_LEVELS = 255
_MAX_BOUND = 65_000
_MAX_BOUNDED_FEATURES = 4096
_BOOK_GROUPS = 128
# Skipped postings may contribute at most this fraction of a query's threshold.
_UNREAD_SHARE = 0.5
# Reading a posting costs about as much as computing upper bounds for this many books.
_BOOKS_PER_POSTING = 3
_WORK_PER_POSTING = 24
_MAX_PRUNED_FEATURES = 64
_WEIGHT_BITS = 10
_GAIN_BITS = 12
# Common features skipped by prefix filtering may contribute at most this fraction of the threshold.
_TAIL_SHARE = 0.85
# Above this many feature matches per book, computing the pair's upper bound is cheaper.
_MAX_MEETINGS_PER_BOOK = 6
_MAX_CANDIDATE_SHARE = 1 / 8
_MAX_TAIL_STEPS = 32
_MAX_HEAD_CELLS = 4_000_000
_WORK_PER_MEETING = 12
# Error margin for float32 dot products, valid within the threshold and feature limits below.
_SUM_ROUNDING = 0.99
_MIN_FLOOR = 1e-6
_MAX_SUMMED_FEATURES = 2**17
# Ties are determined in float32, so bounds must allow for rounding error.
_ROUNDING = 1 - 1e-6

# Parallel arrays: query row index, book, and float32 score.
_Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def are_long_queries(rows: int, entries: int) -> bool:
    """Return whether the average query length indicates full texts rather than a few words."""
    return entries > _MAX_PRUNED_FEATURES * rows


class BlockSearch:
    """Running top-n search for a block of queries, keeping hits that score ``min_score`` or more."""

    def __init__(self, block: pa.Table, carried: Sequence[str], min_score: float):
        self.carried = block.select(carried)
        self.queries = _Entries.of(block)
        self.sizes = np.bincount(self.queries.row, minlength=len(block))
        self.top_n = block["top_n"].to_numpy()
        self.floor = np.full(len(block), min_score, np.float32)
        self.best = np.empty(0, int), np.empty(0, np.int64), np.empty(0, np.float32)
        self.lists = None
        self.books_met = 0
        self.listed_at = 0

    def expect(self, features: np.ndarray, weights: np.ndarray) -> None:
        """Seed thresholds from per-feature normalized weights that at least ``top_n`` books reach.

        Those books may be in another task's shards. All vector weights must be non-negative.
        """
        queries = self.queries
        weight_thresholds = np.bincount(
            features, weights, 1 + queries.feature.max(initial=0)
        )
        scores = queries.weight * weight_thresholds[queries.feature] * _ROUNDING
        np.fmax.at(self.floor, queries.row, scores.astype(np.float32))

    def meet(self, shard: pa.Table) -> None:
        """Search a shard and merge its hits into the running top-n."""
        shard = shard.sort_by("doc_id")
        books = _Entries.of(shard)
        doc_ids = shard["doc_id"].to_numpy()
        results = [self.best]
        self.books_met += len(shard)
        for query, book, score in self._matches(books, len(shard)):
            is_hit = score >= self.floor[query]
            results.append((query[is_hit], doc_ids[book[is_hit]], score[is_hit]))
        self.best = self._keep_best(results)

    def _matches(self, books: "_Entries", num_books: int) -> Iterator[_Hits]:
        """Yield each query's hits in one shard, using the cheapest applicable strategy."""
        is_pending = np.ones(len(self.floor), bool)
        if books.can_be_bounded and self.queries.can_be_bounded:
            yield from self._filtered(books, num_books, is_pending)
            if is_pending.any():
                shared_entries = _AskedEntries(
                    books, num_books, self.queries.only(is_pending)
                )
                yield from self._pruned(shared_entries, is_pending)
                yield from self._bounded(shared_entries, is_pending)
        yield from self._scanned(books, num_books, is_pending)

    def _keep_best(self, found: Sequence[_Hits]) -> _Hits:
        """Return each query's ``top_n`` hits and raise its threshold to the n-th score, if any."""
        query, book, score = map(np.concatenate, zip(*found))
        order = _argsort_hits(query, book, score)
        query = query[order]
        book = book[order]
        score = score[order]
        starts = _run_starts(query)
        slots_left = self.top_n[query] - _concat_ranges(
            0, np.diff(starts, append=len(query))
        )
        np.maximum.at(self.floor, query[slots_left == 1], score[slots_left == 1])
        return query[slots_left > 0], book[slots_left > 0], score[slots_left > 0]

    def hits(self) -> Iterator[pa.RecordBatch]:
        """Yield the top hits as batches of query passthrough columns, ``doc_id`` and ``score``."""
        for start, stop in _iter_chunk_bounds(np.full(len(self.best[0]), 16)):
            query, doc_id, score = (array[start:stop] for array in self.best)
            hits = self.carried.take(query).append_column("doc_id", pa.array(doc_id))
            yield from hits.append_column(
                "score", pa.array(score.astype(float))
            ).to_batches()

    def _filtered(
        self, books: "_Entries", num_books: int, is_pending: np.ndarray
    ) -> Iterator[_Hits]:
        """Yield hits for queries resolved by prefix filtering and clear them in ``is_pending``."""
        if not (
            are_long_queries(len(self.sizes), self.sizes.sum())
            and (self.floor > 0).any()
        ):
            return
        # Rebuild rarely: threshold growth slows, and an index for lower thresholds stays valid.
        if self.books_met >= 1.9 * self.listed_at:
            self.lists = _RarestFirstIndex(self.queries, self.floor, books, num_books)
            self.listed_at = self.books_met
        is_done = self.lists.is_listed.copy()
        if not is_done.any():
            return
        candidate_budget = _MAX_CANDIDATE_SHARE * num_books + self.top_n
        results = [tuple(array[:0] for array in self.best)]
        num_buffered = 0
        for query, book in self.lists.reaching(books, num_books, self.floor, is_done):
            candidate_budget -= np.bincount(query, minlength=len(candidate_budget))
            is_done &= candidate_budget >= 0
            query, book = query[is_done[query]], book[is_done[query]]
            score = self.lists.scores(books, query, book)
            is_hit = score >= self.floor[query]
            results.append((query[is_hit], book[is_hit], score[is_hit]))
            num_buffered += np.count_nonzero(is_hit)
            if num_buffered > _WORK_PER_CHUNK:
                results = [self._keep_best(results)]
                num_buffered = 0
        is_pending &= ~is_done
        hits = self._keep_best(results)
        yield tuple(array[is_done[hits[0]]] for array in hits)

    def _pruned(
        self, books: "_AskedEntries", is_pending: np.ndarray
    ) -> Iterator[_Hits]:
        """Yield hits for queries that need few postings and clear them in ``is_pending``."""
        max_cost = books.count / _BOOKS_PER_POSTING
        is_short = is_pending & (self.floor > 0) & (self.sizes <= _MAX_PRUNED_FEATURES)
        if not is_short.any():
            return
        rows = np.flatnonzero(is_short)
        queries = self.queries.only(is_short)
        index = _ImpactOrderedIndex(books)
        # Scale the weights so that every query's threshold is 1.
        floor = self.floor[rows].astype(float) * _ROUNDING
        scaled = queries._replace(weight=queries.weight / floor[queries.row])
        budgets, lengths = index.heads(scaled, len(rows))
        is_cheap = np.bincount(queries.row, lengths, len(rows)) <= max_cost
        lengths *= is_cheap[queries.row]
        read_counts = np.bincount(queries.row, lengths + 1, len(rows))
        for start, stop in _iter_chunk_bounds(read_counts * _WORK_PER_POSTING):
            chunk_rows = rows[start:stop]
            span = slice(*np.searchsorted(queries.row, [start, stop]))
            query, book = index.reaching(
                scaled.of_rows(start, stop), budgets[span], lengths[span]
            )
            lookups = (
                np.bincount(query, minlength=len(chunk_rows)) * self.sizes[chunk_rows]
            )
            is_done = is_cheap[start:stop] & (lookups <= max_cost)
            query, book = query[is_done[query]], book[is_done[query]]
            is_pending[chunk_rows[is_done]] = False
            chunk = queries.of_rows(start, stop)
            yield chunk_rows[query], book, books.scores(
                chunk, self.sizes[chunk_rows], query, book
            )

    def _bounded(
        self, books: "_AskedEntries", is_pending: np.ndarray
    ) -> Iterator[_Hits]:
        """Yield hits for queries resolved by upper-bound pruning and clear them in ``is_pending``."""
        sizes, num_books = self.sizes, books.count
        min_lookups = sizes * np.where(self.floor > 0, 1, self.top_n)
        is_short = (
            is_pending & (sizes <= _MAX_BOUNDED_FEATURES) & (min_lookups <= num_books)
        )
        if not is_short.any():
            return
        rows = np.flatnonzero(is_short)
        queries = self.queries.only(is_short)
        shard = _QuantizedShard(books, queries)
        posting_counts = np.bincount(
            queries.row, shard.list_length[queries.feature], len(rows)
        )
        for start, stop in _iter_chunk_bounds(posting_counts + shard.padded_books):
            chunk_rows = rows[start:stop]
            chunk = queries.of_rows(start, stop)
            bounds, scale = shard.bounds(chunk, len(chunk_rows))
            is_cheap, results = np.ones(len(chunk_rows), bool), []
            # Score the books with the highest bounds first to raise the threshold early.
            for min_bound in (_top_n_lower_bound(bounds, self.top_n[chunk_rows]), 1):
                cutoff = np.clip(
                    self.floor[chunk_rows] * scale * _ROUNDING,
                    min_bound,
                    _MAX_BOUND + 1,
                )
                cells = np.flatnonzero(bounds >= cutoff.astype(np.uint16)[:, None])
                bounds.reshape(-1)[cells] = 0
                query, book = np.divmod(cells, shard.padded_books)
                is_cheap &= (
                    np.bincount(query, minlength=len(chunk_rows)) * sizes[chunk_rows]
                    <= num_books
                )
                query, book = query[is_cheap[query]], book[is_cheap[query]]
                scored = (
                    chunk_rows[query],
                    book,
                    books.scores(chunk, sizes[chunk_rows], query, book),
                )
                results = [self._keep_best([*results, scored])]
            is_pending[chunk_rows[is_cheap]] = False
            is_done = ~is_pending[results[0][0]]
            yield tuple(array[is_done] for array in results[0])

    def _scanned(
        self, books: "_Entries", num_books: int, is_pending: np.ndarray
    ) -> Iterator[_Hits]:
        if not is_pending.any():
            return
        rows = np.flatnonzero(is_pending)
        queries = self.queries.only(is_pending)
        shard = _Shard(books, num_books, queries, len(rows))
        posting_counts = np.bincount(
            queries.row, shard.list_length[queries.feature], len(rows)
        )
        for start, stop in _iter_chunk_bounds(posting_counts + num_books + shard.width):
            chunk_rows = rows[start:stop]
            scores = shard.scores(queries.of_rows(start, stop), len(chunk_rows))
            is_hit = scores >= self.floor[chunk_rows, None]
            if np.count_nonzero(is_hit) <= 2 * self.top_n[chunk_rows].sum():
                query, book = np.divmod(np.flatnonzero(is_hit), num_books)
            else:
                query, book = _top_n_indices(scores, self.top_n[chunk_rows])
            yield chunk_rows[query], book, scores[query, book]


def _iter_chunk_bounds(costs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split rows into cache-sized (start, stop) chunks based on per-row ``costs``."""
    chunk_ids = np.cumsum(costs) // _WORK_PER_CHUNK
    return pairwise([*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(costs)])


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _argsort_hits(query: np.ndarray, book: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Return indices that sort by query, descending score and book. Fast on nearly sorted input."""
    bits = (score + np.float32(0)).view(np.int32)
    keys = (query << 32) - np.where(bits < 0, bits ^ 0x7FFFFFFF, bits)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    tie_positions = np.flatnonzero(keys[1:] == keys[:-1])
    is_tied = np.zeros(len(keys), bool)
    is_tied[tie_positions] = is_tied[tie_positions + 1] = True
    tied = order[is_tied]
    order[is_tied] = tied[np.lexsort((book[tied], keys[is_tied]))]
    return order


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys with their indices. Sorting packed values is faster than ``argsort``."""
    bits = len(keys).bit_length()
    if keys.max(initial=0) >> (63 - bits):
        return np.sort(keys), np.argsort(keys, kind="stable")
    packed = np.sort(keys << bits | np.arange(len(keys)))
    return packed >> bits, packed & (2**bits - 1)


def _concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


class _Entries(NamedTuple):
    """Sparse unit vectors in coordinate (COO) format."""

    row: np.ndarray
    feature: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> "_Entries":
        lengths = pc.list_value_length(vectors["features"]).to_numpy()
        row = np.repeat(np.arange(len(vectors)), lengths)
        norm = vectors["norm"].to_numpy()
        weight = (
            pc.list_flatten(vectors["weights"]).to_numpy()
            / np.where(norm > 0, norm, 1)[row]
        )
        return cls(row, pc.list_flatten(vectors["features"]).to_numpy(), weight)

    def take(self, selection: np.ndarray | slice) -> "_Entries":
        return self._make(array[selection] for array in self)

    def of_rows(self, start: int, stop: int) -> "_Entries":
        subset = self.take(slice(*np.searchsorted(self.row, [start, stop])))
        return subset._replace(row=subset.row - start)

    def only(self, row_mask: np.ndarray) -> "_Entries":
        if row_mask.all():
            return self
        subset = self.take(row_mask[self.row])
        return subset._replace(row=(np.cumsum(row_mask) - 1)[subset.row])

    def shared_with(self, other: "_Entries", num_features: int) -> "_Entries":
        is_shared = np.bincount(other.feature, minlength=num_features) > 0
        return self.take(np.flatnonzero(is_shared[self.feature]))

    def lengths(self, rows: int) -> np.ndarray:
        return np.sqrt(np.bincount(self.row, self.weight**2, rows))

    @property
    def can_be_bounded(self) -> bool:
        return self.weight.min(initial=0) >= 0 and np.isfinite(
            self.weight @ self.weight
        )


class _AskedEntries:
    """Shard entries whose feature occurs in any query, indexed for scoring individual pairs."""

    def __init__(self, books: _Entries, count: int, queries: _Entries):
        self.count = count
        self.space = 1 + int(
            max(books.feature.max(initial=0), queries.feature.max(initial=0))
        )
        self.entries = books.shared_with(queries, self.space)
        keys, order = _sort_with_indices(
            self.entries.row * self.space + self.entries.feature
        )
        self.keys = np.append(keys, count * self.space)
        self.weights = np.append(self.entries.weight[order], 0)

    def scores(
        self, queries: _Entries, sizes: np.ndarray, query: np.ndarray, book: np.ndarray
    ) -> np.ndarray:
        """Return each pair's exact float32 cosine. ``sizes`` is the entry count of each query."""
        # Order lookups by book for CPU cache locality.
        order = np.argsort(book)
        lengths = sizes[query[order]]
        entries = _concat_ranges((np.cumsum(sizes) - sizes)[query[order]], lengths)
        pair = np.repeat(order, lengths)
        keys = book[pair] * self.space + queries.feature[entries]
        position = np.searchsorted(self.keys, keys)
        products = (
            queries.weight[entries]
            * self.weights[position]
            * (self.keys[position] == keys)
        )
        return np.bincount(pair, products, len(query)).astype(np.float32)


class _RarestFirstIndex:
    """Inverted index over a block of queries, used for prefix filtering.

    Features are grouped into frequency bands, from rare to common. A vector's *suffix norm* at a
    band is its L2 norm over that band and all later ones, so those bands contribute at most the
    product of the two suffix norms to a score. A book is matched to a query only in bands where
    that product is not safely below the query's threshold. Posting lists are sorted by the suffix
    norm this requires of a book, so each book reads only a prefix of each list.
    """

    def __init__(
        self, queries: _Entries, floor: np.ndarray, books: _Entries, num_books: int
    ):
        """``books`` is used only to estimate feature frequencies and select the queries to index."""
        self.queries = queries
        self.sizes = np.bincount(queries.row, minlength=len(floor))
        self.first_entry = np.cumsum(self.sizes) - self.sizes
        # The last feature ID is a sentinel for all IDs above the largest query feature.
        self.space = 2 + int(queries.feature.max(initial=0))
        self.steps = min(_MAX_TAIL_STEPS, max(2, _MAX_HEAD_CELLS // self.space))
        self.unpacked = np.zeros(self.space)
        books = self._within_space(books)
        query_freq = np.bincount(queries.feature, minlength=self.space)
        total_freq = query_freq + np.bincount(books.feature, minlength=self.space)
        self.band = (2 * np.log2(1 + total_freq * (query_freq > 0))).astype(np.uint8)
        self.bands = 1 + int(self.band.max())

        self.unread = _TAIL_SHARE * np.maximum(floor, 0)
        cell, self.lengths, suffix_norms = self._banded(queries, len(floor))
        self.needed = self._step(
            self.unread[:, None] / np.where(suffix_norms > 0, suffix_norms, 1)
        )
        keys = queries.feature.astype(np.int64) * self.steps + self.needed.take(cell)

        match_counts = np.bincount(
            queries.row, self._readers(keys, books, num_books), len(floor)
        )
        self.is_listed = (floor >= _MIN_FLOOR) & (self.sizes <= _MAX_SUMMED_FEATURES)
        is_costly = self.is_listed & (match_counts > _MAX_MEETINGS_PER_BOOK * num_books)
        # Indexing a few costly queries is still cheaper than building another shard layout.
        if match_counts[is_costly].sum() > _MAX_MEETINGS_PER_BOOK * len(books.row):
            self.is_listed &= ~is_costly
        indexed_entries = np.flatnonzero(self.is_listed[queries.row])
        keys, order = _sort_with_indices(keys[indexed_entries])
        self.before = self._counts_before(keys)
        postings = np.empty(
            len(queries.row), [("query", np.int32), ("weight", np.float32)]
        )
        postings["query"], postings["weight"] = queries.row, queries.weight
        self.postings = postings.take(indexed_entries[order])

    def _within_space(self, books: _Entries) -> _Entries:
        return books._replace(
            feature=np.minimum(books.feature, self.space - 1, dtype=np.int64)
        )

    def _banded(
        self, vectors: _Entries, rows: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each entry's flat (vector, band) index, the band norms and the suffix norms."""
        cell = vectors.row * self.bands + self.band.take(vectors.feature)
        squares = np.bincount(cell, vectors.weight**2, rows * self.bands).reshape(
            rows, self.bands
        )
        suffix_norms = np.sqrt(np.cumsum(squares[:, ::-1], axis=1))[:, ::-1]
        return cell, np.sqrt(squares).astype(np.float32), suffix_norms

    def _step(self, suffix_norms: np.ndarray) -> np.ndarray:
        return np.minimum(suffix_norms * self.steps, self.steps - 1).astype(
            np.uint8, order="C"
        )

    def _counts_before(self, keys: np.ndarray) -> np.ndarray:
        counts = np.bincount(keys + 1, minlength=self.space * self.steps + 1)
        return np.cumsum(counts, dtype=np.int32)

    def _readers(self, keys: np.ndarray, books: _Entries, num_books: int) -> np.ndarray:
        """Count the ``books`` that would read the posting for each of ``keys``."""
        cell, _, suffix_norms = self._banded(books, num_books)
        offsets = self._counts_before(
            books.feature * self.steps + self._step(suffix_norms).take(cell)
        )
        return offsets[self.steps :: self.steps].take(
            keys // self.steps
        ) - offsets.take(keys)

    def reaching(
        self, books: _Entries, num_books: int, floor: np.ndarray, is_active: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (active query, book) candidates that may reach ``floor``, in book order.

        The caller may raise thresholds and deactivate queries between batches.
        """
        for first, last in _iter_chunk_bounds(
            _WORK_PER_MEETING * np.bincount(books.row, minlength=num_books)
        ):
            chunk = self._within_space(books.of_rows(first, last))
            cell, band_norms, suffix_norms = self._banded(chunk, last - first)
            book_levels = self._step(suffix_norms)
            keys = chunk.feature * self.steps
            starts = self.before.take(keys)
            prefix_lengths = (
                self.before[1:].take(keys + book_levels.take(cell)) - starts
            )
            for start, sums in self._sums(
                chunk, last - first, starts, prefix_lengths.astype(np.int64)
            ):
                cutoff = np.where(is_active, floor * _SUM_ROUNDING, np.inf)
                cells = np.flatnonzero(sums >= cutoff - self.unread)
                book, query = np.divmod(cells + start * len(floor), len(floor))
                is_skipped = self.needed.take(query, axis=0) > book_levels.take(
                    book, axis=0
                )
                skipped_norms = self.lengths.take(query, axis=0) * is_skipped
                suffix_bound = np.einsum(
                    "ij,ij->i", skipped_norms, band_norms.take(book, axis=0)
                )
                is_candidate = sums.take(cells) + suffix_bound >= cutoff[query]
                yield query[is_candidate], first + book[is_candidate]

    def _sums(
        self,
        books: _Entries,
        num_books: int,
        starts: np.ndarray,
        prefix_lengths: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each book chunk's start index and its partial scores from posting list prefixes."""
        num_queries = len(self.sizes)
        match_counts = np.bincount(books.row, prefix_lengths, num_books)
        matched = np.flatnonzero(prefix_lengths > 0)
        books = books.take(matched)
        starts = starts[matched]
        prefix_lengths = prefix_lengths[matched]
        for start, stop in _iter_chunk_bounds(
            _WORK_PER_MEETING * match_counts + 2 * num_queries
        ):
            span = slice(*np.searchsorted(books.row, [start, stop]))
            postings = self.postings.take(
                _concat_ranges(starts[span], prefix_lengths[span])
            )
            cell = np.repeat(
                (books.row[span] - start) * num_queries, prefix_lengths[span]
            )
            cell += postings["query"]
            products = np.repeat(
                books.weight[span].astype(np.float32), prefix_lengths[span]
            )
            products *= postings["weight"]
            sums = np.zeros((stop - start, num_queries), np.float32)
            np.add.at(sums.reshape(-1), cell, products)
            yield start, sums

    def scores(
        self, books: _Entries, query: np.ndarray, book: np.ndarray
    ) -> np.ndarray:
        """Return exact float32 cosines. Pairs must share a feature and be sorted by book."""
        scores = np.empty(len(query), np.float32)
        for start, stop in _iter_chunk_bounds(self.sizes[query] * _WORK_PER_MEETING):
            sizes = self.sizes[query[start:stop]]
            book_rows = book[start:stop] - book[start]
            chunk = self._within_space(books.of_rows(book[start], book[stop - 1] + 1))
            entries = _concat_ranges(self.first_entry[query[start:stop]], sizes)
            features = self.queries.feature.take(entries).astype(np.int64)
            products = self.queries.weight.take(entries)
            pair_offsets = np.cumsum(sizes) - sizes
            runs = _run_starts(book_rows)
            book_spans = np.searchsorted(
                chunk.row, [book_rows[runs], book_rows[runs] + 1]
            ).tolist()
            query_spans = pairwise([*pair_offsets[runs].tolist(), len(entries)])
            for span, (low, high) in zip(map(slice, *book_spans), query_spans):
                self.unpacked[chunk.feature[span]] = chunk.weight[span]
                products[low:high] *= self.unpacked[features[low:high]]
                self.unpacked[chunk.feature[span]] = 0
            scores[start:stop] = np.add.reduceat(products, pair_offsets)
        return scores


class _ImpactOrderedIndex:
    """A shard's posting lists, sorted by descending weight, for queries scaled to a threshold of 1.

    Each query feature gets a score *budget*, and a query's budgets sum to less than 1. A book can
    reach the threshold only if a weight product exceeds its budget, so only list prefixes are read.
    """

    def __init__(self, books: _AskedEntries):
        entries = books.entries
        self.num_books = books.count
        self.peak = entries.weight.max(initial=1)
        self.keys, order = _sort_with_indices(
            self._key(entries.feature, entries.weight)
        )
        self.book = entries.row[order]
        self.weight = entries.weight[order]
        lengths = np.bincount(entries.feature, minlength=books.space)
        self.start = np.cumsum(lengths) - lengths
        self.mass = np.bincount(entries.feature, entries.weight, books.space)

    def _key(self, feature: np.ndarray, weight: np.ndarray) -> np.ndarray:
        inverted_weight = (1 - np.minimum(weight / self.peak, 1)) * (
            2**_WEIGHT_BITS - 1
        )
        return feature.astype(np.int64) << _WEIGHT_BITS | inverted_weight.astype(
            np.int64
        )

    def heads(self, queries: _Entries, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's budget (larger for long lists) and how many postings may exceed it."""
        impact = queries.weight * self.mass[queries.feature]
        total = np.bincount(queries.row, impact, rows)
        budgets = impact * (_UNREAD_SHARE / np.where(total > 0, total, 1))[queries.row]
        min_weight = np.full(len(budgets), np.inf)
        np.divide(budgets, queries.weight, out=min_weight, where=queries.weight > 0)
        keys, order = _sort_with_indices(self._key(queries.feature, min_weight))
        ends = np.empty_like(order)
        ends[order] = np.searchsorted(self.keys, keys, "right")
        return budgets, ends - self.start[queries.feature]

    def reaching(
        self, queries: _Entries, budgets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, book) candidates far enough over budget to possibly reach the threshold."""
        posting = _concat_ranges(self.start[queries.feature], lengths)
        cell = np.repeat(queries.row * self.num_books, lengths) + self.book[posting]
        # Round gains up and pack them into the low bits of the cell index to sort both at once.
        required_gain = 2**_GAIN_BITS - 1
        scale = required_gain / (1 - _UNREAD_SHARE)
        gain = np.repeat(queries.weight * scale, lengths) * self.weight[posting]
        gain -= np.repeat(budgets * scale - 1, lengths)
        packed = np.sort(
            cell << _GAIN_BITS | np.clip(gain, 0, required_gain).astype(np.int64)
        )
        cell = packed >> _GAIN_BITS
        starts = _run_starts(cell)
        sums = np.diff(
            np.append(0, np.cumsum(packed & required_gain))[
                np.append(starts, len(packed))
            ]
        )
        return np.divmod(cell[starts[sums >= required_gain]], self.num_books)


class _QuantizedShard:
    """A shard with weights rounded up to integers: dense for common features, sparse for others."""

    def __init__(self, shard: _AskedEntries, queries: _Entries):
        books = shard.entries.shared_with(queries, shard.space)
        num_books = shard.count
        self.num_books = num_books
        self.padded_books = num_books + -num_books % _BOOK_GROUPS
        self.scale = _BOOK_LEVELS / max(1, books.lengths(num_books).max())
        books = books._replace(weight=books.weight * self.scale)

        doc_freq = np.bincount(books.feature, minlength=shard.space)
        common = np.flatnonzero(doc_freq > _ROW_SHARE * num_books)
        common = common[
            np.argsort(-doc_freq[common])[: _MAX_ROW_CELLS // self.padded_books]
        ]
        self.place = np.full(shard.space, -1)
        self.place[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), self.padded_books), np.uint16)
        dense = books.take(np.flatnonzero(self.place[books.feature] >= 0))
        self.matrix[self.place[dense.feature], dense.row] = np.ceil(dense.weight)

        self.list_length = np.where(self.place < 0, doc_freq, 0)
        self.list_start = np.cumsum(self.list_length) - self.list_length
        sparse = np.flatnonzero(self.list_length[books.feature])
        self.postings = books.take(
            sparse[_sort_with_indices(books.feature[sparse].astype(np.int64))[1]]
        )

    def bounds(self, queries: _Entries, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return an upper bound on each pair's scaled score, and the scale factor of each query."""
        # Rounding adds at most this much to a norm; the product of the norms must fit in uint16.
        rounding_error = np.sqrt(np.bincount(queries.row, minlength=rows))
        levels = _MAX_BOUND / (_BOOK_LEVELS + rounding_error) - rounding_error
        scale = levels / np.maximum(1, queries.lengths(rows))
        weight = queries.weight * scale[queries.row]
        position = self.place[queries.feature]
        is_common = (position >= 0) & (weight > 0)
        factors = np.ceil(weight[is_common]).astype(np.uint16)
        matrix_rows = position[is_common]
        offsets = np.searchsorted(queries.row[is_common], np.arange(rows + 1)).tolist()
        bounds = np.empty((rows, self.padded_books), np.uint16)
        for row, (start, stop) in zip(bounds, pairwise(offsets)):
            submatrix = self.matrix.take(matrix_rows[start:stop], axis=0)
            np.einsum("i,ij->j", factors[start:stop], submatrix, out=row)
        # Add 1 to keep zero-score books, which may be needed to fill the top-n.
        bounds[:, : self.num_books] += 1

        lengths = self.list_length[queries.feature]
        posting = _concat_ranges(self.list_start[queries.feature], lengths)
        cell = (
            np.repeat(queries.row * self.padded_books, lengths)
            + self.postings.row[posting]
        )
        products = np.ceil(np.repeat(weight, lengths) * self.postings.weight[posting])
        np.add.at(bounds.reshape(-1), cell, products.astype(np.uint16))
        return bounds, scale * self.scale


def _top_n_lower_bound(bounds: np.ndarray, top_n: np.ndarray) -> np.ndarray:
    """Return a lower bound on each row's ``top_n``-th largest value, falling back to 1."""
    group_maxima = np.sort(
        bounds.reshape(len(bounds), -1, _BOOK_GROUPS).max(axis=1), kind="stable"
    )
    lower_bound = group_maxima[np.arange(len(bounds)), -np.minimum(top_n, _BOOK_GROUPS)]
    return np.maximum(1, lower_bound * (top_n <= _BOOK_GROUPS))


class _Shard:
    """Shard layout for one block: a dense matrix for common features, posting lists for the rest."""

    def __init__(
        self, books: _Entries, num_books: int, queries: _Entries, num_queries: int
    ):
        num_features = 1 + max(
            books.feature.max(initial=0), queries.feature.max(initial=0)
        )
        doc_freq = np.bincount(books.feature, minlength=num_features)
        pair_counts = doc_freq * np.bincount(queries.feature, minlength=num_features)
        common = np.flatnonzero(pair_counts > _DENSE_SHARE * num_books * num_queries)
        common = common[
            np.argsort(-pair_counts[common])[: _MAX_DENSE_CELLS // num_books]
        ]
        self.width = len(common)
        self.column = np.full(num_features, -1)
        self.column[common] = np.arange(self.width)
        self.matrix = self._dense(books, num_books).T

        is_sparse = (pair_counts > 0) & (self.column < 0)
        sparse = books.take(is_sparse[books.feature])
        self.postings = sparse.take(np.argsort(sparse.feature))
        self.list_length = np.where(is_sparse, doc_freq, 0)
        self.list_start = np.cumsum(self.list_length) - self.list_length

    def _dense(self, entries: _Entries, rows: int) -> np.ndarray:
        common = entries.take(self.column[entries.feature] >= 0)
        matrix = np.zeros((rows, self.width))
        matrix[common.row, self.column[common.feature]] = common.weight
        return matrix

    def scores(self, queries: _Entries, rows: int) -> np.ndarray:
        """Return the float32 cosine similarity of every query-book pair."""
        scores = self._dense(queries, rows) @ self.matrix
        lengths = self.list_length[queries.feature]
        posting = _concat_ranges(self.list_start[queries.feature], lengths)
        cell = (
            np.repeat(queries.row * scores.shape[1], lengths)
            + self.postings.row[posting]
        )
        products = np.repeat(queries.weight, lengths) * self.postings.weight[posting]
        np.add.at(scores.reshape(-1), cell, products)
        return scores.astype(np.float32)


def _top_n_indices(
    scores: np.ndarray, top_n: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, column) indices of each row's ``top_n`` scores; ties go to the lowest column."""
    limits = np.minimum(top_n, scores.shape[1])
    max_limit = limits.max()
    top_scores = np.sort(
        np.partition(scores, -max_limit, axis=1)[:, -max_limit:], axis=1
    )
    cutoff = top_scores[np.arange(len(scores)), -limits][:, None]
    is_selected = scores >= cutoff
    overflow_rows = np.flatnonzero(np.count_nonzero(is_selected, axis=1) > limits)
    is_tied = scores[overflow_rows] == cutoff[overflow_rows]
    slots_left = (limits - np.count_nonzero(top_scores > cutoff, axis=1))[
        overflow_rows, None
    ]
    is_selected[overflow_rows] &= ~is_tied | (
        np.cumsum(is_tied, axis=1, dtype=np.int32) <= slots_left
    )
    return np.divmod(np.flatnonzero(is_selected), scores.shape[1])
