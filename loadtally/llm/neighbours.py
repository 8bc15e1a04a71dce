"""Approximate nearest-neighbour search by cosine similarity, using multiple shifted Hilbert curves.

Spark range-partitions and sorts the vectors by their key on each curve. A query is compared with the vectors
within a window of its position on every curve; the top candidates are merged and ranked by exact cosine similarity.

The required window size depends on the data, so it is calibrated: a bounded sample of probes is searched by brute
force, and the smallest window that reaches the target recall on that sample is used.
Clustered embeddings get narrow windows. Unstructured vectors need wide ones, as with any index.
"""

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
)

from loadtally.llm.arrays import Batches, flatten
from loadtally.llm.corpus import deterministic_sample, shard_offsets
from loadtally.llm.hilbert import curve_keys
from loadtally.llm.vectors import (
    group_by_dimension,
    compute_cosine_similarities,
    deduplicate_vectors,
    with_fingerprint,
    to_scaled_matrix,
    normalize_rows,
)
from loadtally.operators.skew import lookup_join
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import checkpoint

log = logging.getLogger(__name__)

_NEIGHBOUR_SCHEMA = "asker bigint, node bigint, score double"
_MIN_WINDOW = 16
_CHUNK_ROWS = 128
# Matrix-product scores within this tolerance of each other may be ties.
_ROUNDING_TOLERANCE = 1e-12


def nearest_neighbours(
    embeddings: DataFrame,
    query_ids: DataFrame,
    k: int = 5,
    curves: int = 16,
    recall: float = 0.97,
    probes: int = 256,
    page_rows: int = 2048,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each of ``query_ids``, excluding the query itself.

    Returns (``query_id``, ``rank``, ``vec_id``, ``score``). Every row is indexed, and the window size is
    calibrated to ``recall`` on at most ``probes`` vectors. Each task holds ``page_rows`` consecutive vectors of
    a curve and the queries whose windows overlap them.

    Ties go to the smaller id, and a query with fewer than ``k`` candidates gets them all. Rows with a null id
    are excluded, as are vectors that are null, empty or zero or contain a null or non-finite component. Vectors
    of different dimensions are never compared. Duplicate rows count once. Other columns are ignored.
    """
    if min(k, curves, probes, page_rows) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k, curves, probes and page_rows must be positive, and recall a share above 0"
        )
    valid_df = with_fingerprint(embeddings).filter(col("fingerprint").isNotNull())
    members = checkpoint(valid_df.select("fingerprint", "vec_id").distinct())
    queries = members.join(
        query_ids.select("vec_id"), "vec_id", "left_semi"
    ).withColumnRenamed("vec_id", "query_id")

    # Identical vectors share one index point and one search. Fetch k + 1, as the top hit is the query's own point.
    index = build_index(deduplicate_vectors(valid_df)[0], curves)
    window = fit_window(index, k, recall, probes)
    query_points = index.join(queries.select("fingerprint").distinct(), "fingerprint")
    neighbours = _search_windows(index, query_points, k + 1, window, page_rows)

    points = index.select("fingerprint", "node")
    duplicate_rank = row_number().over(
        Window.partitionBy("fingerprint").orderBy("vec_id")
    )
    ids = (
        members.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .join(points, "fingerprint")
    )
    sorted_hits = sort_array(
        collect_list(struct((-col("score")).alias("distance"), "vec_id", "score"))
    )
    candidates = lookup_join(
        neighbours, ids.select("node", "vec_id"), ["node"], "inner"
    )
    results = candidates.groupBy("asker").agg(sorted_hits.alias("best"))
    results = results.join(points.withColumnRenamed("node", "asker"), "asker")
    top_hits = F.slice(
        F.filter("best", lambda hit: hit["vec_id"] != col("query_id")), 1, k
    )
    query_results = lookup_join(queries, results, ["fingerprint"], "inner")
    hits = query_results.select("query_id", posexplode(top_hits).alias("place", "hit"))
    return hits.select(
        "query_id", (col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )


def build_index(points: DataFrame, curves: int) -> DataFrame:
    """Checkpoint ``points`` with their ``positions``, one per curve, numbered consecutively across curves."""
    sort_cols = ["curve", "dims", "key", "node"]
    keys = points.select("node", "dims", "embedding").mapInArrow(
        partial(_curve_key_batches, curves),
        "curve bigint, dims int, key bigint, node bigint",
    )
    # The lower 33 bits of monotonically_increasing_id are the row index within the partition.
    row_index = monotonically_increasing_id() % (1 << 33)
    sorted_keys = keys.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    ranked = checkpoint(
        sorted_keys.select(
            "node", spark_partition_id().alias("shard"), row_index.alias("place")
        )
    )
    with_offsets = ranked.join(broadcast(shard_offsets(ranked, count("*"))), "shard")
    positions = sort_array(collect_list(col("shard_start") + col("place")))
    return checkpoint(
        points.join(
            with_offsets.groupBy("node").agg(positions.alias("positions")), "node"
        )
    )


def fit_window(index: DataFrame, k: int, recall: float, probes: int) -> int:
    """Return a window radius that covers ``recall`` of the probes' ``k`` true neighbours on at least one curve."""
    points = index.select("node", "dims", "embedding", "positions")
    probes_by_dims = group_by_dimension(
        deterministic_sample(points, "node", probes).toArrow()
    )
    candidates = points.mapInArrow(
        partial(_scan_for_probes, probes_by_dims, k + 1),
        f"{_NEIGHBOUR_SCHEMA}, gap bigint",
    )
    gaps = (
        _keep_top_k(candidates.filter("asker != node"), k)
        .select("gap")
        .toArrow()["gap"]
        .to_numpy()
    )
    required_window = (
        int(np.quantile(gaps, recall, method="higher")) if len(gaps) else 0
    )
    window = max(required_window, k, _MIN_WINDOW)
    log.info(
        "a window of %d finds %d of the probes' %d true neighbours",
        window,
        (gaps <= window).sum(),
        len(gaps),
    )
    return window


def _search_windows(
    index: DataFrame, queries: DataFrame, k: int, window: int, page_rows: int
) -> DataFrame:
    """Return (``asker``, ``node``, ``score``) for each query's top ``k`` points across its windows on all curves."""

    def assign_pages(points: DataFrame, is_query: bool, radius: int) -> DataFrame:
        bounds = (f"greatest(position - {radius}, 0)", f"(position + {radius})")
        pages = sequence(*(expr(f"{bound} DIV {page_rows}") for bound in bounds))
        exploded = points.select(
            "node",
            "dims",
            "embedding",
            posexplode("positions").alias("curve", "position"),
        )
        return exploded.select(
            "*", lit(is_query).alias("asks"), explode(pages).alias("page")
        )

    pages = (
        assign_pages(index, False, 0)
        .union(assign_pages(queries, True, window))
        .groupBy("curve", "dims", "page")
    )
    candidates = pages.applyInArrow(
        lambda page: _search_page(page, k, window), _NEIGHBOUR_SCHEMA
    )
    return _keep_top_k(
        candidates.groupBy("asker", "node").agg(F.max("score").alias("score")), k
    )


def _keep_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("asker").orderBy(desc("score"), "node"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= k).drop("rank")


def _curve_key_batches(curves: int, batches: Batches) -> Batches:
    for batch in batches:
        for rows in group_by_dimension(batch).values():
            unit_vectors = normalize_rows(to_scaled_matrix(rows))
            for curve in range(curves):
                keys = curve_keys(unit_vectors, curve)
                curve_ids = np.full(len(rows), curve)
                yield pa.record_batch(
                    {
                        "curve": curve_ids,
                        "dims": rows["dims"],
                        "key": keys,
                        "node": rows["node"],
                    }
                )


def _search_page(page: pa.Table, k: int, window: int) -> pa.Table:
    is_query = page["asks"].to_numpy()
    queries = page.filter(is_query)
    points = page.filter(~is_query)
    q_idx, p_idx, scores = _top_k_by_cosine(queries, points, k, window)
    return pa.table(
        {
            "asker": queries["node"].take(q_idx),
            "node": points["node"].take(p_idx),
            "score": scores,
        }
    )


def _scan_for_probes(probes: dict[int, pa.Table], k: int, batches: Batches) -> Batches:
    """Yield each probe's top ``k`` points per batch, with their minimum position ``gap`` across all curves."""
    for batch in batches:
        for dims, points in group_by_dimension(batch).items():
            if dims not in probes:
                continue
            q_idx, p_idx, scores = _top_k_by_cosine(probes[dims], points, k)
            q_pos, p_pos = (
                flatten(side["positions"])[1].reshape(len(side), -1)
                for side in (probes[dims], points)
            )
            q_nodes = probes[dims]["node"].to_numpy()[q_idx]
            gaps = np.abs(q_pos[q_idx] - p_pos[p_idx]).min(axis=1)
            yield pa.record_batch(
                {
                    "asker": q_nodes,
                    "node": points["node"].take(p_idx),
                    "score": scores,
                    "gap": gaps,
                }
            )


def _top_k_by_cosine(
    queries: pa.Table, points: pa.Table, k: int, window: int | None = None
) -> list[np.ndarray]:
    """Return the query indices, point indices and cosine similarities of each query's top ``k`` points.

    If ``window`` is given, only points within that many positions of the query are considered.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(points):
        left = to_scaled_matrix(queries)
        right = to_scaled_matrix(points)
        nodes = points["node"].to_numpy()
        unit_vectors = normalize_rows(right)
        kth = -min(k, len(points))
        for start in range(0, len(queries), _CHUNK_ROWS):
            approx = normalize_rows(left[start : start + _CHUNK_ROWS]) @ unit_vectors.T
            if window is not None:
                gaps = (
                    queries["position"].to_numpy()[start : start + _CHUNK_ROWS, None]
                    - points["position"].to_numpy()
                )
                approx[np.abs(gaps) > window] = -np.inf
            q_idx, p_idx = np.nonzero(
                approx
                > np.partition(approx, kth, axis=1)[:, kth, None] - _ROUNDING_TOLERANCE
            )
            scores = compute_cosine_similarities(left, q_idx + start, right, p_idx)
            top = np.lexsort((nodes[p_idx], -scores, q_idx))[
                np.arange(len(q_idx)) - np.searchsorted(q_idx, q_idx) < k
            ]
            results.append((q_idx[top] + start, p_idx[top], scores[top]))
    return [np.concatenate(parts) for parts in zip(*results)]


def query_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)
