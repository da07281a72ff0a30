"""Nearest neighbours and neighbour counts for every point, without an all-pairs comparison.

Searches run once per distinct point (a *site*), so many identical customers cost the same as one. Each cell
first collects its *halo*: the sites in other cells that may be nearest neighbours of its own sites. The search
is then local, and the neighbour lists, which are far larger than the points, are never shuffled.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from segmentry.functions.arrays import (
    flat,
    to_list_array,
    to_matrix,
    places,
    to_vector_array,
)
from segmentry.functions.geometry import (
    DECIMALS,
    PointIndex,
    min_box_distance,
    max_box_distance,
)
from segmentry.operators.aggregates import aggregate
from segmentry.operators.cells import (
    SITE_KEY,
    Cells,
    apply_per_cell,
    schema_to_ddl,
    with_site_key,
)
from segmentry.operators.joins import skew_join
from segmentry.operators.points import Points


def build_halo(
    cells: Cells,
    count: int,
    radius_fn: Callable[[pa.Table], np.ndarray],
    slack: float = 0.0,
    tie_breaker: str = "first_id",
) -> DataFrame:
    """Replicate sites to each ``cell`` that may need them, recording their source cell as ``origin``.

    ``radius_fn`` returns the search radius of each site in a cell; a negative radius skips the site. Every other
    cell within that radius returns its ``count`` nearest sites. Keys unused by the search are dropped before the shuffle.
    """
    sites = cells.rows.drop(
        *(name for name in (*SITE_KEY, "first_id") if name != tie_breaker)
    )
    boxes, columns = cells.boxes, sites.columns

    def emit_queries(residents, _):
        source_cell = residents["cell"][0].as_py()
        coords = to_matrix(residents["vec"])
        radius = radius_fn(residents)
        for box, in_range in boxes.reached(
            residents["set_id"][0].as_py(), coords, radius / (1 + slack)
        ):
            if boxes.cell[box] != source_cell:
                yield {
                    "cell": boxes.cell[box],
                    "origin": source_cell,
                    "vec": to_vector_array(coords[in_range]),
                    "radius": radius[in_range],
                }

    def process_queries(residents, query_batches):
        residents = residents.sort_by(tie_breaker).select(columns)
        index = None
        pair_keys = np.empty(0, np.int64)
        for batch in query_batches:
            index = index or PointIndex(to_matrix(residents["vec"]))
            query_idx, site_idx, _ = index.nearest(
                to_matrix(batch["vec"]), count, np.asarray(batch["radius"]), slack
            )
            pair_keys, _ = places(
                np.r_[
                    pair_keys,
                    np.asarray(batch["origin"], np.int64)[query_idx]
                    * residents.num_rows
                    + site_idx,
                ]
            )
        target_cells, site_idx = np.divmod(pair_keys, residents.num_rows)
        replicas = residents.take(site_idx)
        yield {
            **dict(zip(columns, replicas.columns)),
            "cell": target_cells,
            "origin": replicas["cell"],
        }

    query_sites = sites.drop(tie_breaker, "members")
    queries = apply_per_cell(
        query_sites,
        None,
        emit_queries,
        "cell int, origin int, vec array<double>, radius double",
        cells.partitions,
    )
    return apply_per_cell(
        sites,
        queries,
        process_queries,
        f"{schema_to_ddl(sites)}, origin int",
        cells.partitions,
    )


def build_approximate_halo(
    cells: Cells, radius_fn: Callable[[pa.Table], np.ndarray], n_spills: int
) -> DataFrame:
    """Approximate ``build_halo`` by replicating each site to the ``n_spills`` nearest other cells within its radius.

    Skipping the query step saves one shuffle and one search, and shuffles at most a fixed multiple of the points.
    """
    boxes, columns = cells.boxes, cells.rows.columns

    def replicate_sites(residents, _):
        source_cell = residents["cell"][0].as_py()
        coords = to_matrix(residents["vec"])
        best_distances = np.full((len(coords), n_spills), np.inf)
        target_cells = np.zeros((len(coords), n_spills), np.int32)
        for box, in_range in boxes.reached(
            residents["set_id"][0].as_py(), coords, radius_fn(residents)
        ):
            if boxes.cell[box] != source_cell:
                distance = min_box_distance(
                    coords[in_range], coords[in_range], boxes.low[box], boxes.high[box]
                )
                farthest_slot = best_distances[in_range].argmax(axis=1)
                is_closer = distance < best_distances[in_range, farthest_slot]
                (
                    best_distances[in_range[is_closer], farthest_slot[is_closer]],
                    target_cells[in_range[is_closer], farthest_slot[is_closer]],
                ) = (distance[is_closer], boxes.cell[box])
        site_idx, slot_idx = np.nonzero(np.isfinite(best_distances))
        replicas = residents.select(columns).take(site_idx)
        yield {
            **dict(zip(columns, replicas.columns)),
            "cell": target_cells[site_idx, slot_idx],
            "origin": replicas["cell"],
        }

    return apply_per_cell(
        cells.rows,
        None,
        replicate_sites,
        f"{schema_to_ddl(cells.rows)}, origin int",
        cells.partitions,
    )


def concat_halo(
    residents: pa.Table, halo_batches: Iterable[pa.RecordBatch]
) -> pa.Table:
    """Concatenate a cell's own sites and its halo, in that order."""
    return pa.Table.from_batches(
        [*residents.to_batches(), *halo_batches]
    ).combine_chunks()


def _search_cell(
    count: int,
    slack: float,
    columns: tuple,
    for_copies: bool,
    residents: pa.Table,
    halo_sites,
):
    """Yield the neighbours of each member in a cell or, if ``for_copies``, of one non-member duplicate per crowded site."""
    n_members = np.asarray(pc.list_value_length(residents["members"]))
    query_sites = (
        np.flatnonzero(n_members > count)
        if for_copies
        else np.arange(residents.num_rows)
    )
    if not len(query_sites):
        return
    sites = concat_halo(residents, halo_sites)
    coords = to_matrix(sites["vec"])
    id_order = pc.sort_indices(flat(sites["members"]))
    ids = flat(sites["members"]).take(id_order)
    member_sites = np.asarray(pc.list_parent_indices(sites["members"]).take(id_order))
    _, neighbour_idx, distances = PointIndex(coords[member_sites]).nearest(
        coords[query_sites], count + 1, slack=slack
    )

    # All points of a site share one neighbour list. Each removes itself, or the last entry if it is not in the list.
    if for_copies:
        member_idx = np.full(len(query_sites), -1)
        query_idx = np.arange(len(query_sites))
    else:
        member_idx = np.flatnonzero(member_sites < residents.num_rows)
        query_idx = member_sites[member_idx]
    neighbour_idx, distances = (
        neighbour_idx.reshape(len(query_sites), -1)[query_idx],
        distances.reshape(len(query_sites), -1)[query_idx],
    )
    keep_mask = neighbour_idx != member_idx[:, None]
    keep_mask[keep_mask.all(axis=1), -1] = False
    neighbour_idx, distances, n_neighbours = (
        neighbour_idx[keep_mask],
        distances[keep_mask],
        keep_mask.sum(axis=1),
    )

    query_rows = residents.take(query_sites[query_idx])
    column_builders = {
        "neighbours": lambda: to_list_array(ids.take(neighbour_idx), n_neighbours),
        "distances": lambda: to_list_array(distances.round(DECIMALS), n_neighbours),
        "lengths": lambda: to_list_array(distances, n_neighbours),
        "cells": lambda: to_list_array(
            np.asarray(pc.coalesce(sites["origin"], sites["cell"]))[
                member_sites[neighbour_idx]
            ],
            n_neighbours,
        ),
    }
    key_columns = {
        "set_id": query_rows["set_id"],
        "cell": query_rows["cell"],
        "id": query_rows["first_id"] if for_copies else ids.take(member_idx),
    }
    yield key_columns | {name: column_builders[name]() for name in columns}


@dataclass(frozen=True)
class NeighbourSearch:
    """Search for the ``count`` nearest neighbours of every point, excluding itself. Ties go to the smaller id.

    Duplicate points are equidistant, so only the first ``count + 1`` of a site can be selected as neighbours.
    These are its *members*; a site that may have additional duplicates is *crowded*.
    """

    points: Points
    count: int
    slack: float
    cells: Cells
    halo_sites: DataFrame

    @classmethod
    def prepare(
        cls,
        points: Points,
        count: int,
        slack: float = 0.0,
        cell_size: int | None = None,
        n_spills: int | None = None,
    ) -> "NeighbourSearch":
        """Deduplicate the points into sites, partition them into cells and build the halo.

        ``slack`` makes the search approximate by skipping regions in the outer part of a point's search radius.
        ``n_spills`` selects ``build_approximate_halo``, which is cheaper still but less accurate.
        """
        # Spark applies the row number filter within each partition before the shuffle.
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(SITE_KEY)} ORDER BY id) AS copy"
        members = (
            with_site_key(points.frame)
            .selectExpr("*", row_number_sql)
            .filter(f"copy <= {count + 1}")
        )
        site_aggs = {
            "set_id": "min(set_id)",
            "vec": "first(vec)",
            "first_id": "min(id)",
            "members": "collect_list(id)",
        }
        cells = Cells.split(points, aggregate(members, SITE_KEY, site_aggs), cell_size)

        def compute_radius(residents):
            return PointIndex(to_matrix(residents["vec"])).sure_radius(count + 1)

        halo_sites = (
            build_approximate_halo(cells, compute_radius, n_spills)
            if n_spills
            else build_halo(cells, count + 1, compute_radius, slack)
        )
        return cls(points, count, slack, cells, halo_sites)

    @property
    def id_type(self) -> str:
        return dict(self.points.frame.dtypes)["id"]

    def _search(self, columns: tuple[str, ...], for_copies: bool) -> DataFrame:
        element_types = {"neighbours": self.id_type, "cells": "int"}
        array_fields = (
            f"{name} array<{element_types.get(name, 'double')}>" for name in columns
        )
        schema = ", ".join([f"set_id int, cell int, id {self.id_type}", *array_fields])
        search_fn = partial(_search_cell, self.count, self.slack, columns, for_copies)
        return apply_per_cell(
            self.cells.rows.drop(*SITE_KEY),
            self.halo_sites,
            search_fn,
            schema,
            self.cells.partitions,
        )

    def of_members(self, *columns: str) -> DataFrame:
        """Return ``set_id``, ``cell`` and ``id`` for all members, with the array columns named in ``columns``.

        Arrays are ordered from the nearest neighbour to the farthest. The options are ``neighbours`` (ids),
        ``cells``, ``distances`` (rounded) and ``lengths`` (unrounded distances).
        """
        return self._search(columns, for_copies=False)

    def per_cell(
        self,
        columns: tuple[str, ...],
        transform: Callable[[dict], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Apply ``transform`` to each cell's ``of_members`` columns, in the same task that runs the search."""
        search_fn = partial(_search_cell, self.count, self.slack, columns, False)

        def process_cell(residents, halo_sites):
            for result in search_fn(residents, halo_sites):
                yield from transform(result)

        return apply_per_cell(
            self.cells.rows.drop(*SITE_KEY),
            self.halo_sites,
            process_cell,
            schema,
            self.cells.partitions,
        )

    @property
    def crowded_sites(self) -> DataFrame:
        """``SITE_KEY``, ``first_id`` and ``last_id`` of the sites that may have non-member duplicates."""
        crowded_df = self.cells.rows.filter(f"size(members) > {self.count}")
        return crowded_df.selectExpr(
            *SITE_KEY, "first_id", "array_max(members) AS last_id"
        )

    def further_copies(self, crowded_df: DataFrame) -> DataFrame:
        """Return ``set_id`` and ``id`` of the non-member duplicates, joined to their ``crowded_sites`` row."""
        return self.cells.to_points(crowded_df).filter("id > last_id").drop("last_id")

    def of_further_copies(self, *columns: str) -> DataFrame:
        """Return the same columns as ``of_members`` for the non-member duplicates."""
        site_neighbours = self._search(columns, for_copies=True).withColumnRenamed(
            "id", "first_id"
        )
        duplicates = self.further_copies(self.crowded_sites)
        return skew_join(
            duplicates,
            site_neighbours,
            ["set_id", "first_id"],
            n_rows=self.points.total,
        ).drop("first_id")

    def of_all_points(self, *columns: str) -> DataFrame:
        """Return the same columns as ``of_members`` for every point."""
        return self.of_members(*columns).unionByName(self.of_further_copies(*columns))


def count_within_radius(points: Points, radii: Mapping[int, float]) -> DataFrame:
    """Return each point's ``set_id``, ``id`` and ``n_within``, the count within its set's radius including itself.

    A site queries only the cells that its radius partly covers; fully covered cells are counted without a query.
    All queries from one cell to another are packed into one row of raw coordinates, and their counts return as one row.
    """
    cells = Cells.of_distinct(points)
    boxes = cells.boxes
    cell_weights = cells.weights
    dimensions = points.dimensions

    def emit_queries(residents, _):
        set_id = residents["set_id"][0].as_py()
        source_cell = residents["cell"][0].as_py()
        coords = to_matrix(residents.sort_by("site")["vec"])
        covered_counts = np.zeros(len(coords), dtype=np.int64)
        for box, in_range in boxes.reached(set_id, coords, radii[set_id]):
            if boxes.cell[box] != source_cell:
                covers_box = (
                    max_box_distance(
                        coords[in_range],
                        coords[in_range],
                        boxes.low[box],
                        boxes.high[box],
                    )
                    <= radii[set_id]
                )
                covered_counts[in_range[covers_box]] += cell_weights[box]
                query_idx = in_range[~covers_box].astype(np.int32)
                yield {
                    "cell": boxes.cell[box],
                    "home": source_cell,
                    "places": [query_idx.tobytes()],
                    "spots": [coords[query_idx].tobytes()],
                }
        yield {
            "cell": source_cell,
            "home": source_cell,
            "counts": [covered_counts.tobytes()],
        }

    def make_count_fn(residents: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        index = PointIndex(to_matrix(residents["vec"]))
        radius = radii[residents["set_id"][0].as_py()]
        return partial(
            index.weight_within, radius=radius, weights=np.asarray(residents["weight"])
        )

    def process_queries(residents, query_batches):
        count_fn = make_count_fn(residents)
        for batch in query_batches:
            for query in batch.select(
                ["home", "places", "spots", "counts"]
            ).to_pylist():
                if query["spots"]:
                    query["counts"] = count_fn(
                        np.frombuffer(query["spots"]).reshape(-1, dimensions)
                    ).tobytes()
                if query["counts"]:
                    yield {
                        "cell": query["home"],
                        "places": [query["places"]],
                        "counts": [query["counts"]],
                    }

    def sum_counts(residents, response_batches):
        residents = residents.sort_by("site")
        totals = make_count_fn(residents)(to_matrix(residents["vec"]))
        for batch in response_batches:
            for indices, counts in zip(
                batch["places"].to_pylist(), batch["counts"].to_pylist()
            ):
                totals[
                    np.frombuffer(indices, np.int32) if indices else slice(None)
                ] += np.frombuffer(counts, np.int64)
        yield {name: residents[name] for name in SITE_KEY} | {"n_within": totals}

    sites = cells.rows.select("set_id", "cell", "site", "vec", "weight")
    response_schema = "cell int, places binary, counts binary"
    queries = apply_per_cell(
        sites,
        None,
        emit_queries,
        f"{response_schema}, home int, spots binary",
        cells.partitions,
    )
    responses = apply_per_cell(
        sites, queries, process_queries, response_schema, cells.partitions
    )
    output_schema = ", ".join(f"{name} bigint" for name in (*SITE_KEY, "n_within"))
    return cells.to_points(
        apply_per_cell(
            cells.rows.drop("first_id"),
            responses,
            sum_counts,
            output_schema,
            cells.partitions,
        )
    )
