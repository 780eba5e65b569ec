"""Self-joins using blocking, with recursive splitting of oversized blocks.

A blocking filter assigns each item to a few blocks so that matching items always share one. After a
single pass, a common word can still put much of the table in one block, where comparison is
quadratic. The filter is therefore reapplied within each oversized block to the remaining part of
its items. No matches are lost, and candidates are never truncated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from lauter.functions.columns import all_of
from lauter.functions.signatures import compute_signature
from lauter.functions.text import extract_char_ngrams
from lauter.operators.joins import join_groups, join_as_structs, union_all
from lauter.session import get_shuffle_partitions
from lauter.sources.scratch import materialize

BLOCK_SIZE = 256
_TILE_SIZE = 256
_BLOCK_SPLIT_COLUMNS = ("block", "indexed", "divisible", "rest")


def generate_candidate_pairs(
    entries: DataFrame,
    split_blocks: Callable[[DataFrame], DataFrame],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Pair each ``indexed`` entry (struct ``a``) with every entry in its block (struct ``b``).

    Entries have an ``item``, a ``block``, the flags ``indexed`` and ``divisible``, and ``rest``,
    the remaining content to split on. While a block has more than ``block_size`` indexed entries,
    ``split_blocks`` reassigns its entries to smaller blocks. If an oversized block cannot be split,
    nearly all its items match, so it is salted into tiles to spread the work across tasks.
    """
    finalized = []
    while True:
        oversized_blocks = materialize(
            entries.groupBy("block")
            .agg(
                count_if("indexed").alias("_size"),
                bool_and("divisible").alias("_divide"),
            )
            .filter(col("_size") > block_size)
        )
        if oversized_blocks.isEmpty():
            break
        finalized.append(entries.join(oversized_blocks, "block", "left_anti"))
        oversized_entries = materialize(entries.join(oversized_blocks, "block"))
        finalized.append(oversized_entries.filter(~col("_divide")))
        entries = split_blocks(
            oversized_entries.filter("_divide").drop("_size", "_divide")
        )

    payload_columns = [
        name for name in entries.columns if name not in _BLOCK_SPLIT_COLUMNS
    ]
    entries = union_all([entries.withColumn("_size", lit(1)), *finalized]).fillna(
        1, "_size"
    )
    index_side = entries.filter("indexed").withColumn(
        "tile", _assign_tile("item", "_size")
    )
    probe_side = entries.withColumn("tile", _explode_tile_indices("_size"))
    # Force a sort-merge join: Spark cannot estimate the fan-out of split_blocks() and may broadcast.
    return join_as_structs(
        index_side.hint("merge"), probe_side, ["block", "tile"], payload_columns
    )


class DistinctTexts:
    """Texts deduplicated within each group, so that identical texts are compared only once.

    ``items`` has one row per distinct text: an ``item`` id, the ``text``, its row count
    (``copies``), the group hash as the initial ``block``, hashed n-grams of ``gram_length``
    (``grams``), and their signature. Rows with a null group or text are excluded.
    """

    def __init__(
        self, rows: DataFrame, group_keys: Sequence[str], text: Column, gram_length: int
    ) -> None:
        has_group_keys = all_of(col(column).isNotNull() for column in group_keys)
        self._rows = rows.filter(has_group_keys & text.isNotNull()).select(
            struct(*group_keys).alias("group"),
            text.alias("text"),
            struct("*").alias("row"),
        )
        self.items = materialize(
            self._rows.groupBy("text", "group")
            .agg(count("*").alias("copies"))
            .withColumn(
                "grams",
                transform(extract_char_ngrams("text", gram_length), _hash_ngram),
            )
            .withColumns(compute_signature("grams"))
            .withColumns(
                {"item": monotonically_increasing_id(), "block": xxhash64("group")}
            )
        )

    def text_pairs(self, candidates: DataFrame) -> DataFrame:
        """Return distinct pairs of items ``a`` and ``b`` with their ``copies`` and ``text``."""
        pairs = (
            candidates.select("a.item", "b.item").toDF("item_a", "item_b").distinct()
        )
        # The pairs are small but compute-heavy, so stop Spark coalescing them into a few partitions.
        pairs = pairs.repartition(
            get_shuffle_partitions(pairs.sparkSession), "item_b", "item_a"
        )
        items = self.items.select("item", struct("item", "copies", "text"))
        for side in "ab":
            pairs = join_groups(
                pairs, items.toDF(f"item_{side}", side), [f"item_{side}"]
            )
        return pairs.select("a", "b")

    def row_pairs(
        self, matches: DataFrame, score: Column, key: str, exact_score: Column
    ) -> DataFrame:
        """Expand exact and fuzzy text matches into row pairs ``a`` and ``b``, lower ``key`` first.

        ``matches`` holds verified candidate pairs, each always in the same order. They keep their
        ``score``, while rows with identical text get ``exact_score``.
        """
        columns = ("item_a", "copies_a", "item_b", "copies_b", "score")
        fuzzy = matches.select("a.item", "a.copies", "b.item", "b.copies", score).toDF(
            *columns
        )
        duplicates = self.items.filter(col("copies") > 1)
        exact = duplicates.select("item", "copies", "item", "copies", exact_score).toDF(
            *columns
        )
        members = join_groups(self._rows, self.items, ["text", "group"]).select(
            "item", _assign_tile(f"row.{key}", "copies"), "group", "row"
        )
        pairs = (
            union_all([fuzzy.distinct(), exact])
            .withColumn("tile_a", _explode_tile_indices("copies_a"))
            .withColumn("tile_b", _explode_tile_indices("copies_b"))
            .repartition(
                get_shuffle_partitions(matches.sparkSession), "item_a", "tile_a"
            )
        )
        for side in "ab":
            join_keys = [f"item_{side}", f"tile_{side}"]
            pairs = pairs.join(
                members.toDF(*join_keys, f"group_{side}", side), join_keys
            )

        a, b = col("a"), col("b")
        in_order = a[key] < b[key]
        # Block ids are hashes and can collide, so group equality must be checked here.
        return pairs.filter(
            (col("group_a") == col("group_b"))
            & (in_order | (col("item_a") != col("item_b")))
        ).select(
            when(in_order, a).otherwise(b).alias("a"),
            when(in_order, b).otherwise(a).alias("b"),
            "score",
        )


def _hash_ngram(gram: Column) -> Column:
    return F.hash(gram)


def _assign_tile(id_column: str, size_column: str) -> Column:
    return pmod(xxhash64(id_column), ceil(col(size_column) / _TILE_SIZE))


def _explode_tile_indices(size_column: str) -> Column:
    return explode(sequence(lit(0), ceil(col(size_column) / _TILE_SIZE) - 1))
