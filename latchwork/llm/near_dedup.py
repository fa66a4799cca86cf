"""Cluster near-duplicate documents by SimHash fingerprint and keep one document per cluster.

Pairs are found by multi-index hashing (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space
with Multi-Index Hashing", 2012). Only distinct fingerprints are searched, so exact duplicates add
no search cost.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from latchwork.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    with_canonical_id,
    exclude_ids,
)
from latchwork.llm.hamming import (
    MAX_BUCKET_SIZE,
    Probe,
    find_matches_within_radius,
    split_evenly,
)
from latchwork.llm.simhash import simhash
from latchwork.llm.workers import Batches, map_batches, split_batches
from latchwork.operators.graph import connected_components
from latchwork.plans.hot_keys import skew_join
from latchwork.plans.scratch import materialize

_EDGE_PARTITION_BYTES = 4 * 1024 * 1024
_MAX_BUFFERED_EDGES = 500_000


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Cluster documents whose fingerprints differ in at most ``max_distance`` bits.

    A segment should have about log2(number of documents) bits; two 32-bit segments suit billions
    of documents. ``segments`` and ``bucket_limit`` affect only performance, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    bucket_limit: int = MAX_BUCKET_SIZE

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per document.

        The component id is the smallest ``doc_id`` in the connected component. Null and blank texts
        have fingerprint 0 and are matched like any other; long texts are hashed in full. Duplicate
        ids resolve to the row with the longest text. Rows with a null id are omitted, since they
        cannot be referenced. Other columns are ignored.
        """
        return self._components(deduplicate_by_id(select_id_and_text(docs)))

    def drop(self, docs: DataFrame) -> DataFrame:
        """Keep the lowest-id document of each component and all null-id rows, with all columns."""
        unique_docs = deduplicate_by_id(docs)
        labels = self._components(select_id_and_text(unique_docs))
        return exclude_ids(
            unique_docs, labels.filter(col("doc_id") != col("component_id"))
        )

    def label(self, fingerprints: DataFrame) -> DataFrame:
        """Assign components to a materialized table of unique ``doc_id`` and its ``fingerprint``."""
        distinct = materialize(
            fingerprints.select("fingerprint").distinct(), "fingerprints"
        )
        matches = find_matches_within_radius(
            distinct, self.max_distance, self.probes, self.bucket_limit
        )
        forest = map_batches(
            matches, _reduce_to_spanning_forest, "node long, neighbour long"
        )
        roots = connected_components(materialize(forest, "links"))
        roots = materialize(roots.withColumnRenamed("node", "fingerprint"), "roots")
        labeled = skew_join(
            fingerprints, roots, ["fingerprint"], "left", spread_by="doc_id"
        )
        labeled = labeled.withColumn("component", coalesce("component", "fingerprint"))
        return with_canonical_id(
            materialize(labeled, "members"), "component", col("doc_id")
        ).select(
            "doc_id",
            "fingerprint",
            col("keep_id").alias("component_id"),
            col("group_size").alias("component_size"),
        )

    def probes(self, positions: Sequence[int]) -> list[Probe]:
        """Return probes that cover the Hamming ball around each segment.

        If two values differ in at most r bits, one of their m segments differs in at most r // m.
        """
        return [
            Probe(segment, flipped)
            for segment in split_evenly(positions, min(self.segments, len(positions)))
            for num_flips in range(
                self.max_distance // min(self.segments, len(positions)) + 1
            )
            for flipped in combinations(segment, num_flips)
        ]

    def _components(self, texts: DataFrame) -> DataFrame:
        fingerprints = simhash(
            texts.dropna(), ["doc_id"], self.shingle_words, lambda _: lit(1)
        )
        return self.label(materialize(fingerprints, "simhash"))


def _reduce_to_spanning_forest(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Reduce a task's edges to one per fingerprint while preserving connectivity.

    A dense cluster has far more edges than nodes, so this avoids shuffling the redundant edges.
    """
    forest = np.empty((2, 0), np.int64)
    for batch in split_batches(batches, _EDGE_PARTITION_BYTES):
        matches = batch["matches"]
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), matches.value_lengths().to_numpy()
        )
        forest = _to_star_edges(
            np.hstack([forest, [sources, matches.flatten().to_numpy()]])
        )
        if forest.shape[1] > _MAX_BUFFERED_EDGES:
            yield pa.record_batch(list(forest), names=["node", "neighbour"])
            forest = forest[:, :0]
    yield pa.record_batch(list(forest), names=["node", "neighbour"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Connect each node directly to the smallest node in its component. Each column is an edge."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.stack([nodes, nodes[parent]])
    return star_edges[:, star_edges[0] != star_edges[1]]
