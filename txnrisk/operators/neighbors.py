"""K-nearest-neighbor join by Euclidean distance, with ties broken by the lowest key.

Indexed rows are partitioned into cells (Lu et al., 2012). A query first searches its own cell to get an upper
bound on the distance to its k-th neighbor, then probes only the cells within that bound. Cells are further
divided into subcells. Nearby queries form small groups, which prune most subcells using projections. A query is
compared with the rows of the remaining subcells by matrix multiplication and returns only its top k. In a large
approximate search, a query probes only the subcells with nearby centroids.

Oversized cells are split into shards, which are materialized once in blocks of bounded size. A query that probes
only a few blocks is shuffled to them. All other queries are serialized in batches and matched to the blocks in a
nested-loop join, which writes no shuffle data, so disk usage scales with the number of rows rather than the
number of probes. Indexed rows start their own search in the block that stores them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from txnrisk.columns import FEATURES_COLUMN, KEY_COLUMN
from txnrisk.functions.numbers import seeded_hash
from txnrisk.operators.cells import (
    CellTree,
    Subcells,
    fit_cells,
    assign_cell,
    assign_query_groups,
)
from txnrisk.operators.relational import top_n_per_group
from txnrisk.session import (
    broadcast_if_small,
    create_local_df,
    materialize,
    broadcast_state,
    get_min_parallelism,
)
from txnrisk.vectors import gather, to_matrix, to_ragged

SHARD_ROWS = 1 << 16
QUERY_BUCKET_ROWS = 1 << 15
MIN_BLOCK_ROWS = 1 << 12
MAX_BLOCK_ROWS = 1 << 17
MAX_SHUFFLED_PROBES = 3
MIN_SHUFFLED_QUERIES = 4 * MAX_BLOCK_ROWS
MIN_ROWS_TO_SKIP_PATCHES = 1 << 17
PAIRS_PER_SALT = 1 << 16
PAIRS_PER_BATCH = 1 << 19

# An approximate search probes only cells within this fraction of the bound. In high dimensions the offset to a
# neighbor is spread over many directions, so its component toward a cell boundary is small.
APPROXIMATE_RADIUS_FACTOR = 0.35

_CANDIDATE_SCHEMA = (
    f"{KEY_COLUMN} bigint, neighbors array<bigint>, distances array<double>"
)
_ROUTE_SCHEMA = (
    f"{_CANDIDATE_SCHEMA}, {FEATURES_COLUMN} array<double>, home int, bound double, offset double, radius double, "
    "party bigint, blocks array<int>"
)
_PAIR_SCHEMA = (
    f"{KEY_COLUMN} bigint, neighbor_no int, neighbor_txn_id bigint, distance double"
)
_PREFILTER_TOLERANCE = 1e-5


class _Pairs(NamedTuple):
    """Candidate pairs, stored as parallel arrays of ``query``, ``neighbor`` key and ``distance``."""

    query: np.ndarray
    neighbor: np.ndarray
    distance: np.ndarray

    @classmethod
    def joined(cls, parts: list[_Pairs]) -> _Pairs:
        """Concatenate ``parts``, which may be an empty list."""
        empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        return cls(*map(np.concatenate, zip(empty, *parts, strict=True)))

    def ranks(self) -> np.ndarray:
        """Return each pair's zero-based rank within its query. The pairs must be sorted."""
        starts = np.flatnonzero(np.append(True, self.query[1:] != self.query[:-1]))
        return np.arange(len(self.query)) - starts.repeat(
            np.diff(starts, append=len(self.query))
        )

    def nearest(self, k: int) -> _Pairs:
        """Return the top k pairs per query, sorted by query, distance and neighbor key."""
        # Complex numbers sort by both parts at once, and presorted runs are cheap. Neighbor keys only break ties.
        sort_key = (
            np.column_stack(
                [np.unique(self.query, return_inverse=True)[1], self.distance]
            )
            .view(complex)
            .ravel()
        )
        order = sort_key.argsort(kind="stable")
        is_tie = sort_key[order[1:]] == sort_key[order[:-1]]
        tied = np.flatnonzero(np.append(is_tie, False) | np.append(False, is_tie))
        order[tied] = order[tied][
            np.lexsort((self.neighbor[order[tied]], sort_key[order[tied]]))
        ]
        ordered = _Pairs(*(values[order] for values in self))
        in_top_k = ordered.ranks() < k
        return _Pairs(*(values[in_top_k] for values in ordered))

    def bounds(self, k: int, queries: int) -> np.ndarray:
        """Return each query's k-th neighbor distance, or infinity if it has fewer. The pairs must be sorted."""
        bounds = np.full(queries, np.inf)
        is_kth = self.ranks() == k - 1
        bounds[self.query[is_kth]] = self.distance[is_kth]
        return bounds

    def per_query(self, keys: pa.ChunkedArray) -> pa.Table:
        """Return one ``_CANDIDATE_SCHEMA`` row per key. The ``query`` values must be indices into ``keys``."""
        list_columns = (
            to_ragged(self.query, values, len(keys))
            for values in (self.neighbor, self.distance)
        )
        return pa.table([keys, *list_columns], [KEY_COLUMN, "neighbors", "distances"])


def _to_prefilter_vectors(points: np.ndarray, as_query: bool) -> np.ndarray:
    """Build float32 vectors whose dot products are lower bounds on squared distances, even after rounding."""
    norms = (1 - _PREFILTER_TOLERANCE) * np.einsum("ij,ij->i", points, points)[:, None]
    ones = np.ones((len(points), 1))
    return np.hstack(
        [points, norms, ones] if as_query else [-2 * points, ones, norms],
        dtype=np.float32,
    )


def _round_up_to_float32(limits: np.ndarray) -> np.ndarray:
    """Convert squared distances to a float32 column vector, padded so that rounding never decreases them."""
    return (limits * (1 + 10 * _PREFILTER_TOLERANCE) + 1e-30).astype(np.float32)[
        :, None
    ]


def _prefilter_pairs(
    lower_bounds: np.ndarray, limits: np.ndarray, norms: np.ndarray, top_n: int
) -> np.ndarray:
    """Return a query-by-candidate mask of pairs that may be within the query's limit and its ``top_n`` nearest.

    A query's ``top_n`` smallest lower bounds cap the distance of any qualifying candidate.
    """
    cap = (
        np.maximum(np.partition(lower_bounds, top_n - 1, axis=1)[:, top_n - 1], 0)
        + 10 * _PREFILTER_TOLERANCE * norms
    )
    return ~(lower_bounds > _round_up_to_float32(np.fmin(limits, cap)))


def _distances(
    points: np.ndarray,
    query: np.ndarray,
    shard_points: np.ndarray,
    candidate: np.ndarray,
) -> np.ndarray:
    offsets = points.take(query, axis=0) - shard_points.take(candidate, axis=0)
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def _read_subcells(shard: pa.Table) -> tuple[Subcells, list[int]]:
    """Return a shard's subcells and the starting row index of each."""
    starts = np.flatnonzero(shard["centre"].combine_chunks().value_lengths())
    return Subcells(to_matrix(shard["centre"].take(starts))), starts.tolist()


@np.errstate(over="ignore", invalid="ignore")
def _candidate_subcells(
    queries: pa.Table, shard: pa.Table, bounds: np.ndarray
) -> np.ndarray:
    """Return a subcell-by-query mask of the shard's subcells that may contain a row within the query's bound."""
    subcells, starts = _read_subcells(shard)
    points = to_matrix(queries[FEATURES_COLUMN])
    query_groups = queries["party"].to_numpy()
    return subcells.reached(
        to_matrix(shard[FEATURES_COLUMN]), starts, points, query_groups, bounds
    )


@np.errstate(over="ignore", invalid="ignore")
def _group_nearby_queries(queries: pa.Table) -> pa.Table:
    """Group nearby queries and sort by group. The group ID, ``party``, is the key of one of its members."""
    leaders = assign_query_groups(to_matrix(queries[FEATURES_COLUMN]))
    return queries.append_column("party", queries[KEY_COLUMN].take(leaders)).take(
        leaders.argsort(kind="stable")
    )


@np.errstate(over="ignore", invalid="ignore")
def _search_subcells(
    queries: pa.Table,
    shard: pa.Table,
    enters: np.ndarray,
    k: int,
    skip_self: bool,
    compared: Accumulator,
) -> _Pairs:
    """Return a superset of each query's k nearest rows within its ``bound``, from the subcells it probes.

    ``enters`` is the subcell-by-query probe mask. Pairs are prefiltered with cheap lower bounds, and exact
    distances are computed for the few that remain.
    """
    keys = queries[KEY_COLUMN].to_numpy()
    points = to_matrix(queries[FEATURES_COLUMN])
    bounds = queries["bound"].to_numpy()
    shard_keys, shard_points, (subcells, starts) = (
        shard[KEY_COLUMN].to_numpy(),
        to_matrix(shard[FEATURES_COLUMN]),
        _read_subcells(shard),
    )
    origin = np.median(subcells.centres, axis=0)
    top_n = k + skip_self
    query_vectors = _to_prefilter_vectors(points - origin, True)
    results = []
    num_buffered = 0
    for (first, end), query_indices in zip(
        pairwise([*starts, len(shard)]), map(np.flatnonzero, enters), strict=True
    ):
        if not len(query_indices):
            continue
        subcell_vectors = _to_prefilter_vectors(shard_points[first:end] - origin, False)
        chunk_size = 1 + PAIRS_PER_BATCH // (end - first)
        for start in range(0, len(query_indices), chunk_size):
            chunk = query_indices[start : start + chunk_size]
            products = subcell_vectors @ gather(query_vectors, chunk, 0).T
            compared.add(products.size)
            # Most queries have no match in a subcell and can be pruned by their smallest lower bound.
            active = np.flatnonzero(
                ~(
                    products.min(axis=0)[:, None]
                    > _round_up_to_float32(bounds[chunk] ** 2)
                )
            )
            if not len(active):
                continue
            chunk = chunk[active]
            lower_bounds = products.T[active]
            limits = bounds[chunk] ** 2
            is_candidate = ~(lower_bounds > _round_up_to_float32(limits))
            if np.count_nonzero(is_candidate) > 2 * top_n * len(chunk):
                is_candidate = _prefilter_pairs(
                    lower_bounds, limits, query_vectors[chunk, -2], top_n
                )
            query, candidate = np.divmod(np.flatnonzero(is_candidate), end - first)
            query, candidate = chunk[query], first + candidate
            distance = _distances(points, query, shard_points, candidate)
            is_match = (distance <= bounds[query]) & ~(
                skip_self & (keys[query] == shard_keys[candidate])
            )
            results.append(
                _Pairs(
                    query[is_match], shard_keys[candidate[is_match]], distance[is_match]
                )
            )
            if (
                num_buffered := num_buffered + len(results[-1].query)
            ) > 2 * top_n * len(queries):
                results = [_Pairs.joined(results).nearest(k)]
                num_buffered = 0
                bounds = np.minimum(bounds, results[0].bounds(k, len(queries)))
    return _Pairs.joined(results)


def _merge_top_k(candidates: pa.Table, k: int) -> pa.Table:
    """Merge the candidates from all probes into each query's k nearest, as ``_PAIR_SCHEMA`` rows."""
    neighbors, distances = (
        candidates[name].combine_chunks() for name in ("neighbors", "distances")
    )
    keys = (
        candidates[KEY_COLUMN].to_numpy().repeat(neighbors.value_lengths().to_numpy())
    )
    top_k = _Pairs(
        keys, neighbors.flatten().to_numpy(), distances.flatten().to_numpy()
    ).nearest(k)
    columns = [
        top_k.query,
        top_k.ranks().astype(np.int32) + 1,
        top_k.neighbor,
        top_k.distance,
    ]
    return pa.table(columns, [KEY_COLUMN, "neighbor_no", "neighbor_txn_id", "distance"])


def _group_round_robin(df: DataFrame, num_partitions: int) -> GroupedData:
    """Group by ``group_no``, distributing the groups round-robin across ``num_partitions`` partitions."""
    return df.repartitionById(num_partitions, "group_no").groupBy("group_no")


def _packed(
    df: DataFrame,
    num_groups: int,
    transform: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Materialize each group as one row of ``group_no`` and Arrow-serialized ``content``, in its own partition."""

    def serialize_group(key: tuple, group: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        group = transform(group) if transform else group
        with pa.ipc.new_stream(sink, group.schema) as writer:
            writer.write_table(group.combine_chunks())
        return pa.table(
            {
                "group_no": pa.repeat(key[0], 1),
                "content": [sink.getvalue().to_pybytes()],
            }
        )

    return materialize(
        _group_round_robin(df, num_groups).applyInArrow(
            serialize_group, "group_no int, content binary"
        )
    )


def _deserialize_table(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(content.as_buffer()).read_all()


def _hash_bucket(purpose: str, num_buckets: Column, key: str = KEY_COLUMN) -> Column:
    return pmod(seeded_hash(0, purpose, key), num_buckets).cast("int")


def _assign_query_bucket(queries: DataFrame, num_buckets: Column) -> Column:
    """Hash each query to one of ``num_buckets`` buckets, keeping query groups together once they are assigned."""
    return _hash_bucket(
        "lane", num_buckets, "party" if "party" in queries.columns else KEY_COLUMN
    )


def _iter_shards(block: pa.Table) -> Iterator[tuple[int, int, pa.Table]]:
    """Yield the ID, cell and rows of each shard in a block."""
    for shard_id, start, size in zip(
        *np.unique(block["shard"], return_index=True, return_counts=True), strict=True
    ):
        yield shard_id, block["cell"][start].as_py(), block.slice(start, size)


@np.errstate(over="ignore", invalid="ignore")
def _sort_into_subcells(block: pa.Table) -> pa.Table:
    """Sort a block by shard and subcell, storing each subcell's centroid in the ``centre`` of its first row."""
    shards = []
    for _, _, shard in _iter_shards(
        block.sort_by([("shard", "ascending"), (KEY_COLUMN, "ascending")])
    ):
        points = to_matrix(shard[FEATURES_COLUMN])
        subcells = Subcells.fit(points)
        subcell_ids, _ = subcells.home(points)
        order = subcell_ids.argsort(kind="stable")
        nonempty_ids, starts = np.unique(subcell_ids[order], return_index=True)
        centroids = to_ragged(
            starts.repeat(points.shape[1]),
            subcells.centres[nonempty_ids].ravel(),
            len(shard),
        )
        shards.append(shard.take(order).append_column("centre", centroids))
    return pa.concat_tables(shards)


class _BlockSearch(NamedTuple):
    """Executor-side logic for searching a block. ``blocks`` maps each cell to the block IDs of its shards."""

    tree: Broadcast[CellTree]
    blocks: Broadcast[dict[int, list[int]]]
    k: int
    skip_self: bool
    reach: float
    skips_patches: bool
    compared: Accumulator

    def _in_own_shard(
        self, queries: pa.Table, shard: pa.Table
    ) -> tuple[_Pairs, np.ndarray]:
        """Search each query's own subcell, then nearby ones. Return its top k and its distance to its centroid."""

        def search(bounds: np.ndarray, enters: np.ndarray) -> _Pairs:
            bounded_queries = queries.append_column("bound", pa.array(bounds))
            return _search_subcells(
                bounded_queries, shard, enters, self.k, self.skip_self, self.compared
            )

        points, (subcells, starts) = to_matrix(
            queries[FEATURES_COLUMN]
        ), _read_subcells(shard)
        subcell_ids, offset = subcells.home(points)
        is_own = subcell_ids == np.arange(len(starts))[:, None]
        top_k = search(np.full(len(points), np.inf), is_own).nearest(self.k)
        bounds = top_k.bounds(self.k, len(points))
        probe_mask = subcells.within(
            points, offset + 2 * bounds * (self.reach if self.skips_patches else 1)
        )
        probe_mask &= _candidate_subcells(queries, shard, bounds)
        return (
            _Pairs.joined([top_k, search(bounds, probe_mask & ~is_own)]).nearest(
                self.k
            ),
            offset,
        )

    def _in_other_shard(self, queries: pa.Table, shard: pa.Table) -> _Pairs:
        if self.skips_patches:
            max_distance = (
                queries["offset"].to_numpy() + 2 * queries["radius"].to_numpy()
            )
            probe_mask = _read_subcells(shard)[0].within(
                to_matrix(queries[FEATURES_COLUMN]), max_distance
            )
        else:
            probe_mask = _candidate_subcells(
                queries, shard, queries["bound"].to_numpy()
            )
        return _search_subcells(
            queries, shard, probe_mask, self.k, self.skip_self, self.compared
        )

    def _improve(
        self,
        candidates: _Pairs,
        queries: pa.Table,
        query_indices: np.ndarray,
        shard: pa.Table,
    ) -> _Pairs:
        """Search a shard for the queries at ``query_indices`` and merge the results with ``candidates``."""
        results = [candidates]
        for start in range(0, len(query_indices), QUERY_BUCKET_ROWS):
            batch_indices = query_indices[start : start + QUERY_BUCKET_ROWS]
            pairs = self._in_other_shard(queries.take(batch_indices), shard)
            results.append(pairs._replace(query=batch_indices[pairs.query]))
        candidates = _Pairs.joined(results)
        return (
            candidates.nearest(self.k)
            if len(candidates.query) > 2 * self.k * len(queries)
            else candidates
        )

    def _roam(
        self,
        candidates: _Pairs,
        queries: pa.Table,
        block: pa.Table,
        own_shards: np.ndarray,
    ) -> _Pairs:
        """Return the updated top k after probing the shards within each query's ``radius``, except its own."""
        points = to_matrix(queries[FEATURES_COLUMN])
        radius = queries["radius"].to_numpy()
        cell_queries = self.tree.value.visitors(
            points, radius, block["cell"].unique().to_pylist()
        )
        for shard_id, cell, shard in _iter_shards(block):
            if cell in cell_queries:
                candidates = self._improve(
                    candidates,
                    queries,
                    cell_queries[cell][own_shards[cell_queries[cell]] != shard_id],
                    shard,
                )
        return candidates.nearest(self.k)

    def _other_blocks(
        self, points: np.ndarray, radius: np.ndarray, home: int
    ) -> pa.Array:
        """List the other blocks within each point's radius, stopping once a list exceeds ``MAX_SHUFFLED_PROBES``."""
        block_ids = np.full((len(points), MAX_SHUFFLED_PROBES + 1), -1, np.int32)
        counts = np.zeros(len(points), np.intp)
        for cell, rows in self.tree.value.visits(points, radius):
            for block in set(self.blocks.value.get(cell, ())) - {home}:
                rows = rows[counts[rows] < block_ids.shape[1]]
                new_rows = rows[(block_ids[rows] != block).all(axis=1)]
                block_ids[new_rows, counts[new_rows]] = block
                counts[new_rows] += 1
        return to_ragged(
            np.nonzero(block_ids >= 0)[0], block_ids[block_ids >= 0], len(points)
        )

    def at_home(
        self, queries: pa.Table, number: int, block: pa.Table
    ) -> Iterator[pa.Table]:
        """Yield ``_ROUTE_SCHEMA`` rows for the queries whose own shard is in this block."""
        for shard_id, _, shard in _iter_shards(block):
            query_indices = np.flatnonzero(queries["shard"].to_numpy() == shard_id)
            for start in range(0, len(query_indices), QUERY_BUCKET_ROWS):
                batch = _group_nearby_queries(
                    queries.take(query_indices[start : start + QUERY_BUCKET_ROWS])
                )
                count = len(batch)
                route = {
                    KEY_COLUMN: batch[KEY_COLUMN],
                    FEATURES_COLUMN: batch[FEATURES_COLUMN],
                    "home": np.full(count, number, np.int32),
                }
                top_k, offset = self._in_own_shard(batch, shard)
                route["bound"], route["offset"] = top_k.bounds(self.k, count), offset
                route["radius"], route["party"] = (
                    route["bound"] * self.reach,
                    batch["party"],
                )
                top_k = self._roam(
                    top_k, pa.table(route), block, np.full(count, shard_id)
                )
                route["bound"] = top_k.bounds(self.k, count)
                route["radius"] = np.minimum(route["radius"], route["bound"])
                route["blocks"] = self._other_blocks(
                    to_matrix(batch[FEATURES_COLUMN]), route["radius"], number
                )
                is_done = route["blocks"].value_lengths().to_numpy() == 0
                route[FEATURES_COLUMN] = batch[FEATURES_COLUMN].take(
                    pa.array(np.arange(count), mask=is_done)
                )
                candidates = top_k.per_query(batch[KEY_COLUMN])
                yield pa.table(
                    dict(zip(candidates.column_names, candidates.columns, strict=True))
                    | route
                )

    def abroad(
        self, queries: pa.Table, number: int, block: pa.Table
    ) -> Iterator[pa.Table]:
        """Yield ``_CANDIDATE_SCHEMA`` rows for the queries from other blocks that have matches in this block."""
        remote_indices = np.flatnonzero(queries["home"].to_numpy() != number)
        remote_indices = remote_indices[
            queries["party"].to_numpy()[remote_indices].argsort()
        ]
        batch_size = max(QUERY_BUCKET_ROWS, PAIRS_PER_BATCH // self.k)
        for start in range(0, len(remote_indices), batch_size):
            batch = queries.take(remote_indices[start : start + batch_size])
            top_k = self._roam(_Pairs.joined([]), batch, block, np.full(len(batch), -1))
            yield top_k.per_query(batch[KEY_COLUMN]).take(np.unique(top_k.query))


def _limit_duplicates(df: DataFrame, kept: int) -> DataFrame:
    """Keep the ``kept`` lowest-key rows per feature vector. Only rows that may exceed the limit are shuffled."""
    hashed_df = df.withColumn("digest", xxhash64(FEATURES_COLUMN))
    frequent_hashes = broadcast_if_small(
        hashed_df.groupBy("digest").count().filter(col("count") > kept).select("digest")
    )
    if frequent_hashes.isEmpty():
        return df
    capped_df = top_n_per_group(
        hashed_df.join(frequent_hashes, "digest", "left_semi"),
        ["digest", FEATURES_COLUMN],
        [KEY_COLUMN],
        kept,
        "copy_no",
    )
    infrequent_df = hashed_df.join(frequent_hashes, "digest", "left_anti")
    return infrequent_df.select(*df.columns).union(
        materialize(capped_df.select(*df.columns))
    )


def _assign_shards_to_blocks(
    cell_sizes: dict[int, int], shard_rows: int, block_rows: int
) -> dict[int, list[int]]:
    """Map each cell to its shards' block IDs. Sibling cells have consecutive IDs, so they usually share a block."""
    blocks, block_ids, start = {}, {}, 0
    for cell, size in sorted(cell_sizes.items()):
        num_shards = max(1, math.ceil(size / shard_rows))
        range_ids = (
            (start + size * shard // num_shards) // block_rows
            for shard in range(num_shards)
        )
        blocks[cell] = [
            block_ids.setdefault(range_id, len(block_ids)) for range_id in range_ids
        ]
        start += size
    return blocks


class NeighborIndex:
    """Index of keys and feature vectors, partitioned into cells for ``k``-nearest-neighbor search.

    Input rows and queries are read several times, so materialize them if they are expensive to compute.
    ``compared_pairs`` counts the pairs prefiltered by all searches so far. ``asking`` selects the rows that
    ``search_in_place`` uses as queries, and defaults to all rows.
    """

    def __init__(
        self,
        df: DataFrame,
        k: int,
        cell_rows: int | None = None,
        shard_rows: int = SHARD_ROWS,
        asking: Column | bool = True,
    ) -> None:
        self._spark, self._k = df.sparkSession, k
        self.compared_pairs = self._spark.sparkContext.accumulator(0)
        # Ties are broken by the lowest key, so only the first k + 1 duplicates of a vector can ever be selected.
        capped_df = _limit_duplicates(
            df.select(KEY_COLUMN, FEATURES_COLUMN, lit(asking).alias("asks")), k + 1
        )
        count = self._row_count = capped_df.count()
        # Larger cells need more comparisons and smaller cells need more probes; this default balances the two.
        cell_rows = cell_rows or min(max(16 * math.isqrt(count), 2048), shard_rows // 2)
        tree = fit_cells(capped_df, count, cell_rows)
        self._tree = broadcast_state(self._spark, tree)
        assigned_df = capped_df.withColumn("cell", assign_cell(self._tree))
        cell_sizes = (
            dict(assigned_df.groupBy("cell").count().collect())
            if tree.centres
            else {0: count}
        )

        num_cores = self._spark.sparkContext.defaultParallelism
        block_rows = min(max(count // num_cores + 1, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)
        blocks = _assign_shards_to_blocks(cell_sizes, shard_rows, block_rows)
        self._cell_blocks = broadcast_state(self._spark, blocks)
        self._block_count = 1 + max(map(max, blocks.values()))
        locations = dict(
            zip(
                blocks,
                zip(accumulate(map(len, blocks.values()), initial=0), blocks.values()),
            )
        )
        # Any shard gives a valid bound, so queries in an empty cell start in the first non-empty cell.
        layout = [
            (cell, *locations.get(cell, locations[next(iter(blocks))]))
            for cell in range(tree.size)
        ]
        self._layout = broadcast(
            create_local_df(
                self._spark, layout, "cell int, first_shard int, blocks array<int>"
            )
        )
        serialized_df = _packed(
            self._placed(assigned_df).withColumnRenamed("block", "group_no"),
            self._block_count,
            _sort_into_subcells,
        )
        self._blocks = serialized_df.selectExpr("group_no AS block", "content AS held")

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add each row's ``shard`` and ``block``, based on its key and ``cell``."""
        shard_offset = _hash_bucket("shard", F.size("blocks"))
        location_cols = (col("first_shard") + shard_offset).alias("shard"), col(
            "blocks"
        )[shard_offset].alias("block")
        return df.join(self._layout, "cell", "left").select(*df.columns, *location_cols)

    def _in_place(self, search_fn: Callable, schema: str) -> DataFrame:
        """Search each block using its own rows flagged by ``asks`` as the queries."""

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, block in zip(
                    batch["block"].to_pylist(),
                    map(_deserialize_table, batch["held"]),
                    strict=True,
                ):
                    for result in search_fn(
                        block.filter(block["asks"]), block_id, block
                    ):
                        yield from result.to_batches()

        return self._blocks.mapInArrow(search_partition, schema)

    def _by_shuffle(
        self,
        probes: DataFrame,
        probe_counts: dict[int, int],
        search_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Shuffle each probe to its ``block``. Heavily probed blocks are replicated across several query buckets."""
        probes_per_core = (
            sum(probe_counts.values()) // self._spark.sparkContext.defaultParallelism
        )
        bucket_rows = min(
            max(probes_per_core // 2, QUERY_BUCKET_ROWS), 2 * MAX_BLOCK_ROWS
        )
        bucket_counts = [
            math.ceil(size / bucket_rows) for size in probe_counts.values()
        ]
        layout = zip(probe_counts, bucket_counts, accumulate(bucket_counts, initial=0))
        layout_df = broadcast(
            create_local_df(self._spark, layout, "block int, lanes int, first_lane int")
        )
        first_bucket = col("first_lane")
        num_buckets = col("lanes")
        probes = probes.join(layout_df, "block", "left").withColumn(
            "group_no", first_bucket + _assign_query_bucket(probes, num_buckets)
        )
        bucket_ids = explode(
            sequence(first_bucket, first_bucket + num_buckets - 1)
        ).alias("group_no")
        blocks = self._blocks.join(layout_df, "block").select(
            col("block").alias("number"), "held", bucket_ids
        )

        def search_cogroup(query_table: pa.Table, block: pa.Table) -> pa.Table:
            results = (
                list(
                    search_fn(
                        query_table,
                        block["number"][0].as_py(),
                        _deserialize_table(block["held"][0]),
                    )
                )
                if len(query_table)
                else []
            )
            return pa.concat_tables(results) if results else pa.table({})

        probes = probes.drop("block", "lanes", "first_lane")
        return (
            _group_round_robin(probes, sum(bucket_counts))
            .cogroup(_group_round_robin(blocks, sum(bucket_counts)))
            .applyInArrow(search_cogroup, schema)
        )

    def _by_loop(
        self, queries: DataFrame, num_queries: int, search_fn: Callable, schema: str
    ) -> DataFrame:
        """Serialize ``queries`` into buckets and search every block for each bucket with a nested-loop join."""
        cores_per_block = (
            self._spark.sparkContext.defaultParallelism // self._block_count
        )
        num_buckets = max(
            1,
            math.ceil(num_queries / MAX_BLOCK_ROWS),
            min(cores_per_block, num_queries // MIN_BLOCK_ROWS),
        )
        serialized_df = _packed(
            queries.withColumn(
                "group_no", _assign_query_bucket(queries, lit(num_buckets))
            ),
            num_buckets,
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query_bytes, block_id, block_bytes in zip(
                    *batch.columns, strict=True
                ):
                    for result in search_fn(
                        _deserialize_table(query_bytes),
                        block_id.as_py(),
                        _deserialize_table(block_bytes),
                    ):
                        yield from result.to_batches()

        return (
            serialized_df.select("content")
            .crossJoin(self._blocks.hint("shuffle_replicate_nl"))
            .mapInArrow(search_partition, schema)
        )

    def _visit(self, queries: DataFrame, search_fn: Callable, schema: str) -> DataFrame:
        """Run ``search_fn`` so that each query probes at least its listed ``blocks``, and no block twice."""
        is_high_fanout = F.size("blocks") > MAX_SHUFFLED_PROBES
        probes = queries.select(
            posexplode(when(is_high_fanout, array(lit(-1))).otherwise(col("blocks")))
        )
        probe_stats = (
            probes.groupBy("col").agg(F.count("*"), count_if(col("pos") == 0)).collect()
        )
        probe_counts = {block: size for block, size, _ in probe_stats}
        num_queries = sum(first_probes for _, _, first_probes in probe_stats)
        num_high_fanout = probe_counts.pop(-1, 0)
        # A shuffle also copies the blocks, which is not worth the cost for a small number of queries.
        if (
            num_queries - num_high_fanout < MIN_SHUFFLED_QUERIES
            or self._block_count == 1
        ):
            return self._by_loop(queries.drop("blocks"), num_queries, search_fn, schema)
        low_fanout_df = queries.withColumn(
            "block", explode(when(~is_high_fanout, col("blocks")))
        ).drop("blocks")
        result_df = self._by_shuffle(low_fanout_df, probe_counts, search_fn, schema)
        return (
            result_df.union(
                self._by_loop(
                    queries.filter(is_high_fanout).drop("blocks"),
                    num_high_fanout,
                    search_fn,
                    schema,
                )
            )
            if num_high_fanout
            else result_df
        )

    def search(
        self, queries: DataFrame, skip_self: bool = True, reach: float = 1.0
    ) -> DataFrame:
        """Return each query's neighbors as one-based ``neighbor_no``, ``neighbor_txn_id`` and exact ``distance``.

        ``skip_self`` excludes the row with the query's own key. The search is exact unless ``reach`` is
        below 1. A query always gets k neighbors if that many exist.
        """
        routed_df = self._placed(
            queries.select(
                KEY_COLUMN, FEATURES_COLUMN, assign_cell(self._tree).alias("cell")
            )
        )
        routed_df = routed_df.select(
            KEY_COLUMN, FEATURES_COLUMN, "shard", array("block").alias("blocks")
        )
        return self._search(partial(self._visit, routed_df), skip_self, reach)

    def search_in_place(self) -> DataFrame:
        """Run an exact ``search`` for the rows selected by ``asking``, without shuffling them to their own blocks.

        The index keeps only the first k + 1 duplicates of a vector. The rest are never neighbors and get no results.
        """
        return self._search(self._in_place, True, 1.0)

    def _search(
        self,
        probe_home_blocks: Callable[[Callable, str], DataFrame],
        skip_self: bool,
        reach: float,
    ) -> DataFrame:
        k = self._k
        skip_subcells = reach < 1 and self._row_count >= MIN_ROWS_TO_SKIP_PATCHES
        searcher = _BlockSearch(
            self._tree,
            self._cell_blocks,
            k,
            skip_self,
            reach,
            skip_subcells,
            self.compared_pairs,
        )
        if self._block_count == 1:
            return probe_home_blocks(
                lambda *args: (
                    _merge_top_k(candidates, k)
                    for candidates in searcher.at_home(*args)
                ),
                _PAIR_SCHEMA,
            )
        routes = materialize(probe_home_blocks(searcher.at_home, _ROUTE_SCHEMA))
        pending_queries = routes.filter(F.size("blocks") > 0).drop(
            "neighbors", "distances"
        )
        remote_candidates = self._visit(
            pending_queries, searcher.abroad, _CANDIDATE_SCHEMA
        )

        num_queries = routes.count()
        num_buckets = 1 + num_queries // (QUERY_BUCKET_ROWS // 4)
        candidates = remote_candidates.union(routes.select(*remote_candidates.columns))
        candidates = candidates.withColumn(
            "group_no", pmod(xxhash64(KEY_COLUMN), num_buckets).cast("int")
        )
        num_partitions = min(
            num_buckets,
            max(num_queries // MAX_BLOCK_ROWS, get_min_parallelism(self._spark)),
        )
        return _group_round_robin(candidates, num_partitions).applyInArrow(
            lambda table: _merge_top_k(table, k), _PAIR_SCHEMA
        )


def knn_self_join(df: DataFrame, k: int, reach: float = 1.0) -> DataFrame:
    """Return each row's ``k`` nearest neighbors, excluding the row itself."""
    return NeighborIndex(df, k).search(df, reach=reach)


def with_neighbor_columns(pairs: DataFrame, df: DataFrame) -> DataFrame:
    """Join ``pairs`` to ``df`` on the neighbor's key to add the neighbor's remaining columns.

    Duplicate rows share the same few neighbors, so the join key can be heavily skewed. Pairs with a hot key
    are salted, and the neighbor's row is replicated for each salt. ``pairs`` is read twice.
    """
    salt_counts = pairs.groupBy("neighbor_txn_id").agg(
        ceil(F.count("*") / PAIRS_PER_SALT).alias("salts")
    )
    hot_keys = broadcast_if_small(salt_counts.filter("salts > 1"))
    num_salts = coalesce("salts", lit(1))
    salted_df = pairs.join(hot_keys, "neighbor_txn_id", "left").withColumn(
        "salt", pmod(xxhash64(KEY_COLUMN), num_salts)
    )
    neighbors_df = df.withColumnRenamed(KEY_COLUMN, "neighbor_txn_id").join(
        hot_keys, "neighbor_txn_id", "left"
    )
    neighbors_df = neighbors_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    # Force a sort-merge join: Spark cannot estimate the number of pairs and would broadcast a side it assumes is small.
    return salted_df.join(
        neighbors_df.drop("salts").hint("merge"), ["neighbor_txn_id", "salt"]
    ).drop("salt", "salts")
