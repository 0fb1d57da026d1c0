"""NumPy kernels for graphs and price indexes that run on executors with bounded-size input.

The module is pickled by value with each task, so executors don't need this package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One million links at Spark's default of 10,000 rows per Arrow batch.
BATCHES_PER_CHUNK = 100


def resolve_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relink each node to the smallest node connected to it, per chunk of `node`-`parent` links."""
    batches = iter(batches)
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        links = pa.Table.from_batches(chunk)
        node_ids = pc.unique(
            pa.chunked_array(links["node"].chunks + links["parent"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(links[name], node_ids).to_numpy() for name in ("node", "parent")
        )
        roots = _find_component_roots(len(node_ids), src, dst)
        children = np.flatnonzero(roots != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(children), "parent": node_ids.take(roots[children])}
        )


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def fit_price_index(holdings: pa.Table) -> pa.Table:
    """Fit one city's smoothed repeat-sales regression from aggregates per purchase and sale year.

    `holdings` has `city`, `bought`, `sold`, the number of sale pairs `n_pairs` and their summed log
    price ratio `gain`. Only observed years are solved for: between them the smoothness penalty
    makes the solution linear, which is equivalent to a single edge of weight 1 / gap.
    """
    purchase_years, sale_years, n_pairs, log_gain = (
        holdings[name].to_numpy() for name in ("bought", "sold", "n_pairs", "gain")
    )
    years = np.union1d(purchase_years, sale_years)
    start_idx = np.searchsorted(years, np.concatenate([purchase_years, years[:-1]]))
    end_idx = np.searchsorted(years, np.concatenate([sale_years, years[1:]]))
    weights = np.zeros((len(years), len(years)))
    np.add.at(
        weights, (start_idx, end_idx), np.concatenate([n_pairs, 1 / np.diff(years)])
    )
    weights = weights + weights.T
    normal_matrix = np.diag(weights.sum(axis=1)) - weights
    log_gain = np.pad(log_gain, (0, len(years) - 1))
    net_log_gain = np.bincount(end_idx, log_gain, len(years)) - np.bincount(
        start_idx, log_gain, len(years)
    )
    log_levels = np.append(
        0.0, np.linalg.solve(normal_matrix[1:, 1:], net_log_gain[1:])
    )

    all_years = np.arange(years[0], years[-1] + 1, dtype=np.int32)
    return pa.table(
        {
            "city": pa.repeat(holdings["city"][0], len(all_years)),
            "index_year": all_years,
            "price_index": 100 * np.exp(np.interp(all_years, years, log_levels)),
            "n_pairs": np.bincount(
                sale_years - years[0], n_pairs, len(all_years)
            ).astype(np.int64),
        }
    )
