"""Exact Jaccard similarity self-join on document word shingles, using grouped prefix filtering.

When shingles are globally ordered by ascending frequency, two similar sets must overlap in their first few shingles,
their *prefixes*. Sets with the same size and prefix form a *group*, which is filtered once for all its members (Bouros,
Ge and Mamoulis, "Spatio-textual similarity joins", 2012). Only groups that pass are expanded and verified.

Pairs are never materialized as rows, since their number is quadratic in the size of a near-duplicate cluster. Instead,
groups are compared in blocks called *hosts*. A group's blocking key (``home``) is its most frequent prefix shingle. It
is a *resident* of that host and is replicated as a *visitor* to higher-frequency hosts whose residents it may match.
A cluster is therefore colocated in a few hosts, and any two groups are compared in at most one. Large hosts are split
into buckets (``lane``) of bounded size. Each bucket pair, or *tile*, emits only a spanning forest of its links
(matching pairs) and a link count per member.

When only cluster assignments are needed, links within a known component are redundant. A few tiles of each large host
are verified first, and the largest resulting component (``family``) is then compared only with the rest of that host.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)

from spokehouse.llm.documents import deduplicate_by_key, split_by_id_bitmap
from spokehouse.llm.runtime import (
    Workspace,
    prepare_workers,
    stored,
    temporary_workspace,
)
from spokehouse.llm.skew import HotKeys
from spokehouse.llm.words import WordBatch, find_run_bounds
from spokehouse.operators.graph import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
FREQUENCY_BUCKETS = 1 << 22
SHINGLES_PER_BUCKET = 400_000

# Prefixes are sized so that matching sets share this many prefix shingles, which filters out chance overlaps.
_MIN_PREFIX_OVERLAP = 4
# Approximate cap on members per bucket, regardless of their size. This bounds the number of pairs in a tile.
_MEMBERS_PER_BUCKET = 1000
# Up to this many buckets, comparing all bucket pairs is about as cheap as finding the largest component first.
_SMALL_BUCKET_COUNT = 8
# Member roles within a host, in bucket order, and the inclusive range of roles each must be compared with.
_ROLES = _VISITOR, _RESIDENT, _FAMILY_RESIDENT, _FAMILY_VISITOR = range(4)
_COMPARABLE_ROLES = {
    _VISITOR: (_RESIDENT, _FAMILY_RESIDENT),
    _RESIDENT: (_VISITOR, _FAMILY_VISITOR),
    _FAMILY_RESIDENT: (_VISITOR, _RESIDENT),
    _FAMILY_VISITOR: (_RESIDENT, _RESIDENT),
}
_FREQUENCY_BUCKETS_PER_ROW = 1 << 14
_MATRIX_COLUMNS = 4096
_PROFILE_SCHEMA = "doc_id long, size long, digest binary, prefix array<long>"
_LINK_SCHEMA = "node long, root long, links long"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    counters: int = FREQUENCY_BUCKETS,
    lane_shingles: int = SHINGLES_PER_BUCKET,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document.

    Each document is a set of 64-bit hashes of its ``shingle_words``-word shingles, with ASCII letters lowercased.
    A shorter text counts as one shingle. Null or blank text has no shingles and matches nothing. Two documents are
    linked if their similarity is at least ``threshold``, and each connected component is labelled with its smallest
    id. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text.

    Shingle frequencies are counted across the corpus in a broadcast hash table with ``counters`` buckets. Both
    ``counters`` and ``lane_shingles`` (shingles per side of a tile) affect only performance, not the result. Disabling
    ``count_links`` omits ``n_links`` and reduces the work for a dense cluster from quadratic to linear.
    """
    return _compute_clusters(
        deduplicate_by_key(docs),
        shingle_words,
        threshold,
        counters,
        lane_shingles,
        count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the lowest-id document in each ``cluster_near_duplicates`` component, preserving the columns of ``docs``."""
    docs = deduplicate_by_key(docs)
    clusters = _compute_clusters(
        docs,
        shingle_words,
        threshold,
        FREQUENCY_BUCKETS,
        SHINGLES_PER_BUCKET,
        count_links=False,
    )
    duplicates = clusters.filter("doc_id != component_id").selectExpr(
        "doc_id AS copy_id"
    )
    candidates, unmatched = split_by_id_bitmap(docs, duplicates)
    return unmatched.union(
        candidates.join(
            duplicates, candidates["doc_id"] == duplicates["copy_id"], "left_anti"
        )
    )


def _compute_clusters(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    counters: int,
    lane_shingles: int,
    count_links: bool,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    spark = docs.sparkSession
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    prepare_workers(spark)
    measure = _JaccardMeasure(
        shingle_words,
        *Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio(),
    )

    with temporary_workspace(spark) as workspace:
        frequencies = spark.sparkContext.broadcast(
            _count_shingle_frequencies(docs, measure, counters, workspace)
        )
        build_profiles = partial(
            map, partial(measure.profiles, frequencies=frequencies)
        )
        profiles = workspace.store(docs.mapInArrow(build_profiles, _PROFILE_SCHEMA))
        shingle_sets = workspace.store(
            profiles.filter("size > 0")
            .groupBy("digest", "size", "prefix")
            .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
            .withColumn("group", xxhash64("size", "prefix"))
        )
        members = workspace.store(
            shingle_sets.drop("digest").join(
                _assign_comparison_hosts(shingle_sets, measure, workspace), "group"
            )
        )
        verifier = _TileVerifier(docs, measure, lane_shingles, workspace)
        links = (
            verifier.all_links(members)
            if count_links
            else verifier.connecting_links(members)
        )

        clusters = shingle_sets.join(
            _find_connected_components(links, workspace), "node", "left"
        ).selectExpr(
            "digest",
            "coalesce(component, node) AS component_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        doc_sizes = profiles.selectExpr("digest", "doc_id", "size AS n_shingles")
        clustered_docs = HotKeys(shingle_sets, "digest", "copies").join(
            doc_sizes.filter("n_shingles > 0"), clusters, "digest"
        )
        blank_docs = doc_sizes.filter("n_shingles = 0").selectExpr(
            "*", "doc_id AS component_id", "0L AS n_links"
        )
        result = clustered_docs.unionByName(blank_docs).drop("digest")
        return stored(result if count_links else result.drop("n_links"))


def _find_connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each linked ``node`` with its total ``links`` and its ``component``, labelled by the smallest node id."""
    link_counts = workspace.store(
        links.groupBy("node").agg(F.sum("links").alias("links"))
    )
    components = connected_components(
        link_counts.select("node"), links.selectExpr("node AS source", "root AS target")
    )
    return link_counts.join(components.drop("size"), "node")


def _count_shingle_frequencies(
    docs: DataFrame, measure: _JaccardMeasure, counters: int, workspace: Workspace
) -> np.ndarray:
    """Count shingle occurrences per hash bucket. Each task emits partial counts, which are summed slice by slice."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(counters, np.int64)
        for batch in batches:
            np.add.at(partial_counts, measure.shingles(batch["text"])[0] % counters, 1)
        for start in range(0, counters, _FREQUENCY_BUCKETS_PER_ROW):
            if (
                chunk := partial_counts[start : start + _FREQUENCY_BUCKETS_PER_ROW]
            ).any():
                yield pa.record_batch(
                    {"first": [start], "counts": [chunk.astype(np.float32).tobytes()]}
                )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.float64(0)
        for batch in batches:
            total = sum(
                (
                    np.frombuffer(chunk, np.float32)
                    for chunk in batch["counts"].to_pylist()
                ),
                total,
            )
        yield pa.record_batch(
            {
                "first": batch["first"][:1],
                "counts": [total.astype(np.float32).tobytes()],
            }
        )

    schema = "first long, counts binary"
    frequencies = np.zeros(counters, np.float32)
    slices = workspace.store(
        docs.mapInArrow(count_partition, schema)
        .groupBy("first")
        .applyInArrow(merge_counts, schema)
    )
    for start, counts in slices.collect():
        frequencies[start : start + _FREQUENCY_BUCKETS_PER_ROW] = np.frombuffer(
            counts, np.float32
        )
    return frequencies


def _assign_comparison_hosts(
    shingle_sets: DataFrame, measure: _JaccardMeasure, workspace: Workspace
) -> DataFrame:
    """Map each ``group`` to every ``host`` where it must be compared, along with its ``role`` in that host."""
    postings = (
        shingle_sets.groupBy("group", "size", "prefix")
        .agg(count("*").alias("members"))
        .selectExpr(
            "group", "size", "members", "posexplode(prefix) AS (position, shingle)"
        )
    )
    shared_shingles = workspace.store(
        postings.groupBy("shingle")
        .agg(F.sum("members").alias("holders"))
        .filter("holders > 1")
    )
    hot_shingles = HotKeys(shared_shingles, "shingle", "holders")
    postings = workspace.store(hot_shingles.join(postings, shared_shingles, "shingle"))
    blocking_keys = postings.groupBy("group").agg(
        expr("max(struct(holders AS crowd, shingle AS home)) AS busiest")
    )
    blocking_keys = workspace.store(blocking_keys.select("group", "busiest.*"))

    postings = postings.join(blocking_keys, "group").withColumn(
        "largest_partner", expr(measure.largest_partner_sql())
    )
    host_postings = postings.groupBy(
        "shingle", col("crowd").alias("host_crowd"), col("home").alias("host")
    ).agg(
        F.sum("members").alias("residents"),
        F.min("size").alias("least_size"),
        F.max("largest_partner").alias("most_size"),
    )
    candidate_hosts = workspace.store(
        hot_shingles.join(postings, host_postings, "shingle")
        .filter(
            "if(host = home, residents > 1, host_crowd > crowd OR host_crowd = crowd AND host > home)"
        )
        .filter("least_size <= largest_partner AND size <= most_size")
        .groupBy("group", "size", "home", "host")
        .agg(count("*").alias("shared"))
        .filter(
            f"shared >= {_MIN_PREFIX_OVERLAP} OR shared * {measure.denominator} >= size * {measure.numerator}"
        )
    )
    residents = hot_shingles.join(
        blocking_keys,
        candidate_hosts.select(col("host").alias("home")).distinct(),
        "home",
    )
    residents = residents.selectExpr("group", "home AS host", f"{_RESIDENT} AS role")
    return residents.unionByName(
        candidate_hosts.filter("host != home").selectExpr(
            "group", "host", f"{_VISITOR} AS role"
        )
    )


@dataclass(frozen=True)
class _TileVerifier:
    """Verifies the members of candidate groups. Within each host, members are hashed into single-role buckets, and
    a *tile* compares one bucket with another or with itself."""

    docs: DataFrame
    measure: _JaccardMeasure
    lane_shingles: int
    workspace: Workspace

    def all_links(self, members: DataFrame) -> DataFrame:
        """Run ``_JaccardMeasure.links`` on every pair of buckets with comparable roles."""
        first_role, last_role = (
            lit(list(roles))[col("role")]
            for roles in zip(*_COMPARABLE_ROLES.values(), strict=True)
        )
        start = col("starts")[first_role]
        end = col("starts")[last_role + 1]
        bucketed = self._in_lanes(members, self._hosts(members)).filter(start < end)
        return self._compared(members, bucketed, sequence(start, end - 1))

    def connecting_links(self, members: DataFrame) -> DataFrame:
        """Find enough links to produce the same connected components as ``all_links``.

        In each large host, adjacent buckets are first compared in a ring. The largest component becomes its ``family``.
        """
        single_role_members = members.withColumn("role", lit(_RESIDENT))
        hosts = self._hosts(single_role_members)
        is_large_host = col("lanes") > _SMALL_BUCKET_COUNT
        if hosts.filter(is_large_host).isEmpty():
            return self.all_links(members)
        bucketed = self.workspace.store(
            self._in_lanes(single_role_members, hosts).filter(is_large_host)
        )
        ring_links = self._compared(
            bucketed,
            bucketed,
            expr("array(pmod(lane - 1, lanes), pmod(lane + 1, lanes))"),
        )

        labelled = self.workspace.store(
            bucketed.select("host", "node").join(
                _find_connected_components(ring_links, self.workspace), "node"
            )
        )
        component_sizes = labelled.groupBy("host", "component").count()
        largest_component = expr("max(struct(count, component)).component AS family")
        top_components = self.workspace.store(
            component_sizes.groupBy("host").agg(
                largest_component, F.sum("count").alias("guests")
            )
        )
        connected = (
            HotKeys(top_components, "host", "guests")
            .join(labelled, top_components, "host")
            .filter("component = family")
        )
        role = expr(
            f"if(family IS NULL, role, if(role = {_RESIDENT}, {_FAMILY_RESIDENT}, {_FAMILY_VISITOR}))"
        )
        members = members.join(
            connected.select("host", "node", "family"), ["host", "node"], "left"
        )
        return ring_links.union(
            self.all_links(
                self.workspace.store(members.withColumn("role", role).drop("family"))
            )
        )

    def _hosts(self, members: DataFrame) -> DataFrame:
        """Return each host's member count (``guests``), bucket count (``lanes``) and role offsets (``starts``)."""
        load = f"least(greatest(size / {self.lane_shingles}, 1 / {_MEMBERS_PER_BUCKET}), 1)"
        bucket_counts = [
            expr(f"ceil(sum(if(role = {role}, {load}, 0)))") for role in _ROLES
        ]
        offsets = list(accumulate(bucket_counts, initial=lit(0)))
        aggregates = (
            count("*").alias("guests"),
            offsets[-1].alias("lanes"),
            array(offsets).alias("starts"),
        )
        return self.workspace.store(members.groupBy("host").agg(*aggregates))

    def _in_lanes(self, members: DataFrame, hosts: DataFrame) -> DataFrame:
        bucket = expr(
            "starts[role] + pmod(xxhash64(node), starts[role + 1] - starts[role])"
        )
        return (
            HotKeys(hosts, "host", "guests")
            .join(members, hosts, "host")
            .withColumn("lane", bucket)
        )

    def _compared(
        self, members: DataFrame, bucketed: DataFrame, other_buckets: Column
    ) -> DataFrame:
        """Join ``bucketed`` members to their texts and verify each member's bucket against ``other_buckets``."""
        docs, _ = split_by_id_bitmap(self.docs, members.select("node"))
        with_texts = bucketed.join(docs.withColumnRenamed("doc_id", "node"), "node")
        tiles = with_texts.withColumn("other", explode(other_buckets)).selectExpr(
            *(
                "host",
                "least(lane, other) AS low_lane",
                "greatest(lane, other) AS high_lane",
            ),
            *("lane", "node", "group", "size", "copies", "prefix", "text"),
        )
        find_links = self.measure.links
        links = tiles.groupBy("host", "low_lane", "high_lane").applyInArrow(
            lambda tile: find_links(tile), _LINK_SCHEMA
        )
        return self.workspace.store(links)


@dataclass(frozen=True)
class _JaccardMeasure:
    """Jaccard similarity of shingle sets, with a match threshold of ``numerator / denominator``."""

    shingle_words: int
    numerator: int
    denominator: int

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum number of shingles a set of this size must share with any matching set."""
        return -(-size * self.numerator // self.denominator)

    def largest_partner_sql(self) -> str:
        """Return SQL combining the size and positional filters: the maximum size of a set that can match a set of
        ``size`` shingles, given that the shingle at ``position`` is among the first few they share.
        """
        overlap = f"least(size, size - position - 1 + {_MIN_PREFIX_OVERLAP})"
        return f"{overlap} * {self.numerator + self.denominator} DIV {self.numerator} - size"

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of all texts in order, including duplicates, and the shingle count per text."""
        words = WordBatch(pc.ascii_lower(texts))
        is_start = words.remaining >= self.shingle_words
        is_start[words.first[words.counts > 0]] = True
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return words.gram_hashes(self.shingle_words)[is_start], counts

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text, sorted ascending."""
        shingles, counts = self.shingles(texts)
        sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(counts))[:-1])
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_shingles
        ]

    def profiles(self, docs: pa.RecordBatch, frequencies: Broadcast) -> pa.RecordBatch:
        """Compute the size, 128-bit digest and prefix of each document's shingle set."""
        shingle_sets = self.sets(docs["text"])
        frequency_table = frequencies.value
        prefixes = []
        for hashes in shingle_sets:
            rarest_first = np.argsort(
                frequency_table[hashes % len(frequency_table)], kind="stable"
            )
            prefixes.append(
                hashes[
                    rarest_first[
                        : len(hashes)
                        - self.least_overlap(len(hashes))
                        + _MIN_PREFIX_OVERLAP
                    ]
                ]
            )
        columns = {
            "doc_id": docs["doc_id"],
            "size": pa.array([len(hashes) for hashes in shingle_sets], pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets], pa.binary()
            ),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
        return pa.record_batch(columns)

    def links(self, tile: pa.Table) -> pa.Table:
        """Return each linked ``node`` with its ``links`` count and ``root``, the smallest node reachable in the tile."""
        tile = tile.sort_by("node")
        node, size, copies = (
            tile[name].to_numpy() for name in ("node", "size", "copies")
        )
        left, right, is_candidate = self._candidates(tile)
        candidate_rows = np.union1d(left, right)
        shingle_sets = dict(
            zip(
                candidate_rows,
                self.sets(tile["text"].take(candidate_rows)),
                strict=True,
            )
        )
        overlap = _intersection_sizes(
            [shingle_sets[member] for member in left],
            [shingle_sets[member] for member in right],
        )
        union = size[left, None] + size[right] - overlap
        row, column = np.nonzero(
            is_candidate & (overlap * self.denominator >= union * self.numerator)
        )
        sources = np.concatenate([left[row], right[column]])
        targets = np.concatenate([right[column], left[row]])
        degree = np.bincount(sources, copies[targets], len(node)).astype(np.int64)
        root = node[_label_components(len(node), sources, targets)]
        return pa.table(
            {
                "node": node[degree > 0],
                "root": root[degree > 0],
                "links": degree[degree > 0],
            }
        )

    def _candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter group pairs by size and prefix. Return the left and right member indices and a candidate pair mask."""
        bucket, group, size = (
            tile[name].to_numpy() for name in ("lane", "group", "size")
        )
        prefixes = tile["prefix"].to_numpy()
        low = tile["low_lane"][0].as_py()
        high = tile["high_lane"][0].as_py()

        def index_bucket(bucket_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            members = np.flatnonzero(bucket == bucket_id)
            _, first_index, group_index = np.unique(
                group[members], return_index=True, return_inverse=True
            )
            return members, members[first_index], group_index

        (left, left_groups, left_index), (right, right_groups, right_index) = (
            index_bucket(low),
            index_bucket(high),
        )
        min_overlap = self.least_overlap(
            np.maximum.outer(size[left_groups], size[right_groups])
        )
        group_mask = (
            np.minimum.outer(size[left_groups], size[right_groups]) >= min_overlap
        )
        group_mask &= _intersection_sizes(
            list(prefixes[left_groups]), list(prefixes[right_groups])
        ) >= np.minimum(min_overlap, _MIN_PREFIX_OVERLAP)
        is_candidate = group_mask[np.ix_(left_index, right_index)]
        if low == high:
            is_candidate = np.triu(is_candidate, 1)
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        return (
            left[row_mask],
            right[column_mask],
            is_candidate[np.ix_(row_mask, column_mask)],
        )


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes between the left and right sets by multiplying incidence matrices."""
    overlap = np.zeros((len(left), len(right)), np.int64)
    if not overlap.size:
        return overlap
    elements = np.concatenate(left + right)
    order = np.argsort(elements)
    row = np.repeat(
        np.arange(len(left) + len(right)), [len(hashes) for hashes in left + right]
    )[order]
    run_starts, run_ends = find_run_bounds(elements[order])
    on_both_sides = (np.minimum.reduceat(row, run_starts) < len(left)) & (
        np.maximum.reduceat(row, run_starts) >= len(left)
    )
    run_lengths = run_ends - run_starts + 1
    width = int(on_both_sides.sum())
    row = row[np.repeat(on_both_sides, run_lengths)]
    column = np.repeat(np.arange(width), run_lengths[on_both_sides])
    for start in range(0, width, _MATRIX_COLUMNS):
        entries = slice(*np.searchsorted(column, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(left) + len(right), min(_MATRIX_COLUMNS, width - start)), np.float32
        )
        incidence[row[entries], column[entries] - start] = 1
        overlap += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlap


def _label_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest index in its connected component. Edges must be given in both directions."""
    labels = np.arange(num_nodes)
    while (labels[sources] != labels[targets]).any():
        np.minimum.at(labels, labels[sources], labels[targets])
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
