"""Exact Jaccard self-join on word shingles by grouped prefix filtering (Bouros et al., VLDB 2012).

1. Deduplicate documents with the same shingle set into one *node*.
2. Apply a lossless prefilter to prune nodes that share too few shingles with the corpus to match.
3. Sort the shingles of the remaining nodes by ascending frequency. Matching sets must have a common
   shingle in their *prefixes*. Nodes with the same size and prefix form a *group*.
4. Apply size and positional filters to pairs of groups that share a prefix shingle. Expand the
   remaining pairs to their members and compute the exact overlap.

Clustering does not need every matching pair. Each node is first compared with the most
representative node for each of its prefix shingles, which merges a large cluster of near-duplicates
in linear time. Step 4 then runs only between nodes that are still in different clusters.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from lauter.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_on_document_key,
    small_batches,
)
from lauter.llm.segments import chunks
from lauter.llm.shingles import shingle_sets
from lauter.operators.components import connected_components
from lauter.operators.joins import join_groups
from lauter.sources.scratch import materialize

_SET_KEY = ("digest", "check", "size")

# The prefilter extends the prefix by one shingle for every this many in the set, and requires
# correspondingly more matches.
_PREFIX_EXTENSION = 12

_HASH_LIST_TYPE = pa.list_(pa.int64())


class JaccardJoin:
    """Find document pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``shingle_sets`` defines each text's set; texts are never truncated. Null, empty and blank texts
    match nothing. Each row is a separate document, even if it is a duplicate or has a null id.
    Other columns are ignored, and empty input gives empty results.
    """

    def __init__(
        self, documents: DataFrame, threshold: float = 0.75, width: int = 5
    ) -> None:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and the width must be positive"
            )
        self._documents, self._width = documents, width
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (cluster's min id)."""
        return self._classified.select(
            "doc_id", col("size").alias("n_shingles"), "component_id"
        )

    def links(self) -> DataFrame:
        """Return ``doc_a``, ``doc_b`` and ``similarity`` for each matching pair of distinct sets.

        Each set is identified by its lowest document id. A cluster of n near-duplicates has up to
        n² / 2 pairs; ``classes`` avoids enumerating them.
        """
        singletons = self._sets.select("node", "group", col("node").alias("component"))
        pairs = self._verified(self._candidates(singletons))
        for side in "ab":
            pairs = pairs.join(
                self._nodes.select("node", "lowest").toDF(side, f"id_{side}"), side
            )
        min_id = least("id_a", "id_b")
        max_id = greatest("id_a", "id_b")
        return pairs.select(min_id.alias("doc_a"), max_id.alias("doc_b"), "similarity")

    def one_of_each_class(self) -> DataFrame:
        """Deduplicate to the row with the lowest id (nulls last) per cluster, with all columns."""
        key_counts = (
            self._classified.groupBy(*DOCUMENT_KEY, "size", "stays")
            .count()
            .filter("size > 0")
        )
        duplicates = key_counts.filter(~col("stays") | (col("count") > 1))
        unique_df = join_on_document_key(
            self._documents, duplicates.select(*DOCUMENT_KEY), "left_anti"
        )
        repeated_canonical_keys = duplicates.filter("stays").select(*DOCUMENT_KEY)
        if repeated_canonical_keys.isEmpty():
            return unique_df
        exact_duplicates = join_on_document_key(
            self._documents, repeated_canonical_keys, "left_semi"
        )
        return unique_df.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))

    @cached_property
    def _rows(self) -> DataFrame:
        """The fingerprint of each document's shingle set."""
        summarize = partial(_summarize_sets, self._threshold)
        added_schema = "digest long, check long, size long, spare long"
        with small_batches(self._documents.sparkSession):
            return materialize(
                self._shingled(
                    select_keyed_texts(self._documents), summarize, added_schema
                )
            )

    @cached_property
    def _nodes(self) -> DataFrame:
        """One row per distinct non-empty shingle set, with its first document in id order."""
        sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
        return materialize(
            self._rows.filter("size > 0")
            .groupBy(*_SET_KEY, "spare")
            .agg(F.min(sort_key).alias("first"), F.min("doc_id").alias("lowest"))
            .withColumn("node", monotonically_increasing_id())
        )

    def _screened(self) -> DataFrame:
        """Prune nodes that cannot match because too many of their lowest hashes are unique."""
        extract_prefixes = partial(_extract_prefix_hashes, self._threshold)
        unique_counts = (
            self._shingled(
                self._documents.select("text"),
                extract_prefixes,
                "digest long, low array<long>",
            )
            .select("digest", explode("low").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("digest").alias("digest"), F.max("digest").alias("other"))
            .filter(col("digest") == col("other"))
            .groupBy("digest")
            .agg(count("*").alias("lone"))
        )
        nodes = self._nodes.join(unique_counts, "digest", "left")
        return nodes.filter(coalesce("lone", lit(0)) <= col("spare"))

    @cached_property
    def _sets(self) -> DataFrame:
        """The prefiltered nodes with their ``shared`` shingles, sorted by ascending frequency.

        Shingles unique to one node are dropped, since they would sort first and never match.
        """
        candidate_keys = self._screened().select(
            "first.doc_id", "first.text_hash", "node"
        )
        with small_batches(candidate_keys.sparkSession):
            texts = join_on_document_key(
                self._documents.select("doc_id", "text"), candidate_keys, "inner"
            )
            shingled_df = materialize(
                self._shingled(
                    texts.select("node", "text"),
                    _to_shingle_column,
                    "shingles array<long>",
                )
            )
        postings = shingled_df.select(
            "node",
            F.size("shingles").cast("long").alias("size"),
            explode("shingles").alias("id"),
        )
        frequencies = postings.groupBy("id").count().filter(col("count") > 1)
        sorted_shingles = sort_array(collect_set(struct("count", "id")))
        return materialize(
            join_groups(postings, frequencies, ["id"])
            .groupBy("node", "size")
            .agg(
                sorted_shingles["id"].alias("shared"),
                (F.sum("count") / col("size")).alias("typicality"),
            )
            .filter(F.size("shared") >= self._least_overlap())
            .withColumn("group", xxhash64("size", self._prefix()))
        )

    @cached_property
    def _groups(self) -> DataFrame:
        """One row per size and prefix, with a ``members`` count and a representative ``head``."""
        return materialize(
            self._sets.groupBy("group", "size", self._prefix().alias("prefix")).agg(
                count("*").alias("members"),
                max_by("node", "typicality").alias("head"),
                F.max("typicality").alias("typicality"),
                F.max(F.size("shared")).alias("shared"),
            )
        )

    @cached_property
    def _prefix_entries(self) -> DataFrame:
        """An inverted index from each prefix ``token`` shared by multiple nodes to its groups.

        ``rest`` counts the shingles from the token's position onward. The nodes may all belong to
        one group, since members can match each other without matching the group's head.

        Shingles from the same passage usually occur in exactly the same prefixes. Only the first
        such token is kept, since a pair that fails the positional filter on it fails on the others.
        """
        exploded = self._groups.select(
            "*", posexplode("prefix").alias("position", "token")
        )
        suffix_length = (col("shared") - col("position")).cast("long").alias("rest")
        entries = exploded.select(
            "token", "group", "size", suffix_length, "head", "typicality", "members"
        )
        first_tokens = (
            entries.groupBy("token")
            .agg(
                F.sum("members").alias("nodes"),
                bit_xor("group").alias("digest"),
                bit_xor(xxhash64("head")).alias("check"),
                F.sum("rest").alias("rests"),
            )
            .filter("nodes > 1")
            .groupBy("digest", "check")
            .agg(max_by("token", "rests").alias("token"))
        )
        return materialize(
            entries.drop("members").join(first_tokens, "token", "left_semi")
        )

    def _likely_pairs(self) -> DataFrame:
        """Pair each node with its group's head, and each head with its tokens' representatives."""
        entries = self._prefix_entries
        representatives = entries.groupBy("token").agg(
            max_by("head", "typicality").alias("leader")
        )
        inter_group_pairs = join_groups(entries, representatives, ["token"]).select(
            "head", "leader"
        )
        intra_group_pairs = self._sets.join(self._groups, "group").select(
            "node", "head"
        )
        return (
            inter_group_pairs.union(intra_group_pairs)
            .toDF("a", "b")
            .filter("a != b")
            .distinct()
        )

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Generate cross-component node pairs whose groups pass the size and positional filters.

        Each index entry is checked against the best-case bounds of every other component for its
        token before being joined to that component's groups. Pairs within a component are never
        generated.
        """
        group_components = members.select("group", "component").distinct()
        entries = join_groups(self._prefix_entries, group_components, ["group"])
        entries = entries.select("token", "component", "group", "size", "rest")
        entries_a, entries_b = (
            _add_column_suffix(entries, side, "token") for side in "ab"
        )
        entries_b = entries_b.filter(self._suffices(col("rest_b"), 2 * col("size_b")))
        component_bounds = entries_b.groupBy("token", "component_b").agg(
            F.min("size_b").alias("size_b"), F.max("rest_b").alias("rest_b")
        )
        b_is_smaller = struct("size_b", "component_b") < struct("size_a", "component_a")
        can_match = self._suffices(
            least("rest_a", "rest_b"), col("size_a") + col("size_b")
        )
        pairs = (
            join_groups(entries_a, component_bounds, ["token"])
            .filter(
                (col("component_a") != col("component_b")) & b_is_smaller & can_match
            )
            .drop("size_b", "rest_b")
            .join(entries_b, ["token", "component_b"])
            .filter(b_is_smaller & can_match)
            .select("group_a", "component_a", "group_b", "component_b")
            .distinct()
        )
        for side in "ab":
            pairs = pairs.join(
                _add_column_suffix(members, side),
                [f"group_{side}", f"component_{side}"],
            )
        return pairs.select("node_a", "node_b").toDF("a", "b")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the node pairs (``a``, ``b``) meeting the threshold, with their ``similarity``."""
        pairs = materialize(pairs)
        for side in "ab":
            sets = _add_column_suffix(self._sets.select("node", "size", "shared"), side)
            pairs = pairs.join(sets.withColumnRenamed(f"node_{side}", side), side)
        overlap = col("overlap")
        total_size = col("size_a") + col("size_b")
        return (
            pairs.withColumn("overlap", F.size(array_intersect("shared_a", "shared_b")))
            .filter(self._suffices(overlap.cast("long"), total_size))
            .select("a", "b", (overlap / (total_size - overlap)).alias("similarity"))
        )

    @cached_property
    def _classified(self) -> DataFrame:
        """Each document's ``component_id``, with ``stays`` flagging the canonical document."""
        initial_edges = self._verified(self._likely_pairs()).select("a", "b")
        members = self._sets.select("node", "group", col("node").alias("component"))
        members = materialize(_merged(members, initial_edges))

        cross_edges = materialize(self._verified(self._candidates(members)))
        if not cross_edges.isEmpty():
            for side in "ab":
                endpoints = members.select("node", "component").toDF(
                    side, f"component_{side}"
                )
                cross_edges = cross_edges.join(endpoints, side)
            members = materialize(
                _merged(members, cross_edges.select("component_a", "component_b"))
            )

        clustered_nodes = self._nodes.join(members, "node")
        canonical_docs = clustered_nodes.groupBy("component").agg(
            F.min("first").alias("winner")
        )
        canonical_by_node = join_groups(members, canonical_docs, ["component"]).select(
            "node", "winner"
        )
        nodes = self._nodes.join(canonical_by_node, "node", "left")
        nodes = nodes.select(*_SET_KEY, coalesce("winner", "first").alias("winner"))
        is_canonical = col("doc_id").eqNullSafe(col("winner.doc_id")) & (
            col("text_hash") == col("winner.text_hash")
        )
        return materialize(
            join_groups(self._rows, nodes, _SET_KEY, "left").select(
                *DOCUMENT_KEY,
                "size",
                coalesce("winner.doc_id", "doc_id").alias("component_id"),
                is_canonical.alias("stays"),
            )
        )

    def _shingled(
        self,
        df: DataFrame,
        derive_columns: Callable[[list[np.ndarray]], dict],
        added_schema: str,
    ) -> DataFrame:
        """Replace ``text`` with the ``added_schema`` columns derived from its shingle set."""
        width = self._width
        base_schema = df.drop("text").schema

        def shingle_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                derived = derive_columns(list(shingle_sets(chunk["text"], width)))
                yield pa.record_batch(
                    {name: chunk[name] for name in base_schema.names} | derived
                )

        return df.mapInArrow(
            shingle_partition,
            f"{base_schema.toDDL()}, {added_schema}" if base_schema else added_schema,
        )

    def _least_overlap(self) -> Column:
        """Return the minimum number of shingles a set must share with any matching set."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")

    def _prefix(self) -> Column:
        return F.slice(
            "shared", 1, (F.size("shared") - self._least_overlap() + 1).cast("int")
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for set sizes summing to ``total_size``."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator


def _add_column_suffix(df: DataFrame, suffix: str, *exclude: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in df.columns)
    )


def _merged(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and update each member's ``component``."""
    labels = connected_components(edges).toDF("component", "label")
    labelled_df = join_groups(members, labels, ["component"], "left")
    return labelled_df.withColumn("component", coalesce("label", "component")).drop(
        "label"
    )


def _prefix_filter_bounds(threshold: Fraction, size: int) -> tuple[int, int]:
    """Return the prefilter's prefix length and how many prefix hashes may be unique to the set.

    At most ``size - min_overlap`` of a set's shingles are missing from a matching set. If both
    prefixes are e hashes longer than that bound, both contain the e lowest shared hashes.
    """
    min_overlap = math.ceil(threshold * size)
    prefix_length = min(size, size - min_overlap + size // _PREFIX_EXTENSION + 1)
    return prefix_length, prefix_length - (min_overlap // _PREFIX_EXTENSION + 1)


def _compute_digests(sets: list[np.ndarray]) -> np.ndarray:
    digest_bytes = b"".join(
        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
    )
    return np.frombuffer(digest_bytes, np.int64).reshape(-1, 2).T


def _summarize_sets(threshold: Fraction, sets: list[np.ndarray]) -> dict:
    digest, checksum = _compute_digests(sets)
    sizes = [len(shingles) for shingles in sets]
    max_unique = [_prefix_filter_bounds(threshold, size)[1] for size in sizes]
    return {"digest": digest, "check": checksum, "size": sizes, "spare": max_unique}


def _extract_prefix_hashes(threshold: Fraction, sets: list[np.ndarray]) -> dict:
    prefixes = [
        shingles[: _prefix_filter_bounds(threshold, len(shingles))[0]]
        for shingles in sets
    ]
    return {
        "digest": _compute_digests(sets)[0],
        "low": pa.array(prefixes, _HASH_LIST_TYPE),
    }


def _to_shingle_column(sets: list[np.ndarray]) -> dict:
    return {"shingles": pa.array(sets, _HASH_LIST_TYPE)}
