"""Connected components, based on the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The small-star step is replaced by union-find within each partition, which saves iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.sources.storage import materialise, create_workspace

# Number of edges a task buffers at a time. Components split across batches merge in later iterations.
_EDGE_BATCH_SIZE = 1 << 20


def find_connected_components(
    input_edges: DataFrame, endpoint_cols: tuple[str, str]
) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component.

    Roots have no row of their own. Each iteration redirects edges towards smaller nodes while
    preserving connectivity, until every component is a star. This converges in a polylogarithmic
    number of iterations, even for a single long chain.
    """
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    workspace = create_workspace(input_edges.sparkSession)
    edges = materialise(
        _contract_within_partitions(edges.filter(F.col("node") != F.col("root"))),
        workspace,
    )
    while True:
        # Materialise so Spark can split partitions skewed by a high-degree node in the join below.
        min_neighbours_df = materialise(_find_min_neighbours(edges), workspace)
        if min_neighbours_df.filter(F.col("n_links") > 1).isEmpty():
            return edges
        # Large-star step: connect each node's larger neighbours to its smallest neighbour.
        redirected_edges = edges.join(
            min_neighbours_df, F.col("root") == F.col("end"), "left"
        ).select("node", F.coalesce("least", "root").alias("root"))
        prev_workspace = workspace
        workspace = create_workspace(input_edges.sparkSession)
        edges = materialise(
            _contract_within_partitions(redirected_edges.repartition("node")), workspace
        )
        prev_workspace.discard()


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union `left[i]` and `right[i]` in place, keeping `roots[n]` the smallest node connected to n."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_star_edges(nodes: pa.Array, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root. `roots` holds indices into `nodes`."""
    (leaves,) = np.nonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"node": nodes.take(leaves), "root": nodes.take(roots[leaves])}
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour (`least`) and degree of each node (`end`) with a smaller neighbour."""
    endpoints = F.array(
        F.struct(F.col("node").alias("end"), F.col("root").alias("smaller")),
        F.struct(F.col("root").alias("end"), F.lit(None).alias("smaller")),
    )
    return (
        edges.select(F.inline(endpoints))
        .groupBy("end")
        .agg(F.min("smaller").alias("least"), F.count("*").alias("n_links"))
        .filter(F.isnotnull("least"))
    )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with star graphs that preserve connectivity."""
    return edges.mapInArrow(
        lambda batches: map(_contract_to_stars, _coalesce_batches(batches)),
        edges.schema,
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= _EDGE_BATCH_SIZE:
            yield pa.concat_batches(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    roots = np.arange(len(nodes))
    union_components(
        roots,
        *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
    )
    return build_star_edges(nodes, roots)
