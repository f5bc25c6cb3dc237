"""Exact Jaccard self-join on word shingles, used to group near-duplicate documents.

Exact duplicates are removed first, and sets with too many unshared tokens to reach the threshold
are filtered out. The rest are partitioned into tiles of bounded size, which `set_skipping` joins.
Groups are computed in two passes:

1. Compare sets with the same MinHash, splitting large buckets randomly across tiles. This connects
   nearly every group, however large, with work proportional to its size.
2. Apply prefix filtering: two sets can match only if their prefixes share a token. Candidates that
   are still in different groups are compared in a tile, which makes the result exact.

This avoids enumerating all pairs within a group.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from candlemill.llm.components import connected_components
from candlemill.llm.copies import deduplicate_texts, hash_texts, join_text_results
from candlemill.llm.frames import column, salted_join, unpack_passthrough
from candlemill.llm.scratch import Store, scratch, stored
from candlemill.llm.set_skipping import JaccardThreshold, Tile
from candlemill.llm.shingles import build_ordered_sets

SHINGLE_WORDS = 5
CELL_TOKENS = 400_000
# Fixed cost per set, added to its token count, which also caps the number of tiny sets in a cell.
SET_OVERHEAD = 200


def near_duplicate_groups(
    docs: DataFrame,
    rule: JaccardThreshold = JaccardThreshold(),
    width: int = SHINGLE_WORDS,
    text: str = "text",
    doc_id: str = "doc_id",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row to a near-duplicate group, adding `n_shingles`, `component_id` (smallest id
    in the connected component), `group_size` and `copy_of` (smallest id with identical text).

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set holds the 63-bit hashes
    of its distinct `width`-word n-grams, or of the whole word sequence if that is shorter. Two rows
    are linked if their Jaccard similarity is at or above the threshold of `rule`.

    Null, empty or blank texts have an empty set and form singleton groups. Long texts are not
    truncated. Duplicate rows count as exact copies. A row with a null id is linked as usual, but
    its id is not chosen to identify the group. Columns not in `keep` are dropped, and empty input
    returns no rows.
    """
    grouped_df = _assign_groups(docs, rule, width, text, doc_id, keep)
    return unpack_passthrough(
        grouped_df, ["n_shingles", "component_id", "group_size", "copy_of"]
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: JaccardThreshold = JaccardThreshold(),
    width: int = SHINGLE_WORDS,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of `near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by the smallest text digest, and duplicate
    rows are reduced to one. Rows without words are always kept.
    """
    rows = _assign_groups(docs, rule, width, text, doc_id, docs.columns)
    is_leader = expr("digest = leader.digest AND id <=> leader.id")
    leaders = rows.filter((col("group_size") > 1) & is_leader).dropDuplicates(
        ["digest"]
    )
    return unpack_passthrough(rows.filter("group_size = 1").unionByName(leaders), [])


def similar_pairs(
    docs: DataFrame,
    rule: JaccardThreshold = JaccardThreshold(),
    width: int = SHINGLE_WORDS,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return each similar pair of distinct texts once: `id_a`, `id_b`, `intersection`, `union`.

    Shingling and edge cases follow `near_duplicate_groups`, and each text is identified by its
    `copy_of` id. The output is quadratic in group size, so use it for auditing, not deduplication.
    """

    def find_pairs(members: pa.Table, tile: Tile) -> pa.Table:
        ids = members["text_id"].to_numpy()
        sizes = members["size"].to_numpy()
        pairs = [np.zeros((4, 0), np.int64)]
        for i, matches, overlaps in tile.answers(members["label"].to_numpy()):
            unions = sizes[i] + sizes[matches] - overlaps
            pairs.append(
                np.stack(
                    [np.full(len(matches), ids[i]), ids[matches], overlaps, unions]
                )
            )
        return pa.table(
            list(np.concatenate(pairs, axis=1)), ["a", "b", "intersection", "union"]
        )

    rows = hash_texts(docs, text, [doc_id], column(doc_id).alias("id"))
    with scratch(docs.sparkSession, "jaccard-join") as store:
        texts = store(deduplicate_texts(rows, F.min("id").alias("id")))
        sets = store(build_ordered_sets(texts, width, rule.percent, store))
        schema = "a long, b long, intersection long, union long"
        edges = _join_tiles(
            _assign_candidate_tiles(sets, rule, store), sets, rule, find_pairs, schema
        )
        for side in "ab":
            edges = edges.join(
                texts.selectExpr(f"text_id AS {side}", f"id AS id_{side}"), side
            )
        pair = sort_array(array("id_a", "id_b"))
        edges = edges.select(
            pair[0].alias("id_a"), pair[1].alias("id_b"), "intersection", "union"
        )
        return stored(edges, "similar-pairs")


def link_counts(
    docs: DataFrame,
    rule: JaccardThreshold = JaccardThreshold(),
    width: int = SHINGLE_WORDS,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Count the other rows similar to each row, including exact duplicates, as `n_links`.

    Shingling and edge cases follow `near_duplicate_groups`. Pairs are counted within their tile and
    never shuffled, but all are examined, so the cost is quadratic in a group's distinct texts.
    """

    def count_links(members: pa.Table, tile: Tile) -> pa.Table:
        n_copies = members["n_copies"].to_numpy()
        counts = np.zeros_like(n_copies)
        for i, matches, _ in tile.answers(members["label"].to_numpy()):
            counts[i] += n_copies[matches].sum()
            counts[matches] += n_copies[i]
        return pa.table({"text_id": members["text_id"], "found": counts})

    rows = hash_texts(docs, text, keep)
    with scratch(docs.sparkSession, "jaccard-join") as store:
        texts = store(deduplicate_texts(rows))
        sets = store(build_ordered_sets(texts, width, rule.percent, store))
        texts = texts.drop("text").join(sets.select("text_id", "size"), "text_id")
        members = _assign_candidate_tiles(sets, rule, store)
        members = members.join(texts.select("text_id", "n_copies"), "text_id")
        totals = _join_tiles(
            members, sets, rule, count_links, "text_id long, found long"
        )
        totals = totals.groupBy("text_id").agg(F.sum("found").alias("found"))
        n_links = "if(size = 0, 0, n_copies - 1 + zeroifnull(found)) AS n_links"
        results = texts.join(totals, "text_id", "left").selectExpr(
            "digest", "n_copies", n_links
        )
        results = stored(results, "link-counts")
    return unpack_passthrough(
        join_text_results(rows.drop("text"), results), ["n_links"]
    )


def _assign_groups(
    docs: DataFrame,
    rule: JaccardThreshold,
    width: int,
    text: str,
    doc_id: str,
    keep: Sequence[str],
) -> DataFrame:
    rows = hash_texts(docs, text, keep, column(doc_id).alias("id"))
    with scratch(docs.sparkSession, "jaccard-join") as store:
        texts = store(deduplicate_texts(rows, F.min("id").alias("id")))
        sets = store(build_ordered_sets(texts, width, rule.percent, store))
        roots = _find_group_roots(_filter_linkable(sets), rule, store)
        texts = texts.drop("text").join(sets.select("text_id", "size"), "text_id")
        texts = _with_component_label(texts, roots)
        leader = F.min(struct(isnull("id").alias("unnamed"), "id", "digest")).alias(
            "leader"
        )
        groups = store(
            texts.groupBy("label").agg(leader, F.sum("n_copies").alias("n_rows"))
        )
        results = salted_join(texts, groups, "label", "n_rows", "text_id")
        results = results.withColumnRenamed("id", "copy_of").drop(
            "text_id", "label", "n_bytes"
        )
        results = stored(results, "near-duplicates")
    has_words = col("size") > 0
    return join_text_results(rows.drop("text"), results).withColumns(
        {
            "n_shingles": col("size"),
            "component_id": when(has_words, col("leader.id")).otherwise(col("id")),
            "group_size": when(has_words, col("n_rows")).otherwise(1),
        }
    )


def _filter_linkable(sets: DataFrame) -> DataFrame:
    return sets.filter(col("min_hashes").isNotNull())


def _with_component_label(df: DataFrame, roots: DataFrame) -> DataFrame:
    df = df.join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
    return df.withColumn("label", coalesce("root", "text_id")).drop("root")


def _find_group_roots(
    sets: DataFrame, rule: JaccardThreshold, store: Store
) -> DataFrame:
    """Return (node, root) pairs of text ids from the MinHash and prefix-filtering passes."""

    def find_spanning_edges(members: pa.Table, tile: Tile) -> pa.Table:
        initial_labels = members["label"].to_numpy()
        labels = initial_labels.copy()
        for i, matches, _ in tile.answers(labels):
            if len(matches):
                merged_labels = np.append(labels[matches], labels[i])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        changed = labels != initial_labels
        return pa.table({"a": initial_labels[changed], "b": labels[changed]})

    def build_edges(members: DataFrame) -> DataFrame:
        return _join_tiles(members, sets, rule, find_spanning_edges, "a long, b long")

    buckets = sets.select("text_id", "n_shared", explode("min_hashes").alias("key"))
    candidates = _assign_cells(buckets, store).selectExpr(
        "cell AS tile", "text_id", "text_id AS label"
    )
    roots = connected_components(build_edges(candidates), store)
    missed_edges = store(
        build_edges(_tiles_by_prefix(_with_component_label(sets, roots), rule, store))
    )
    return (
        roots
        if missed_edges.isEmpty()
        else connected_components(missed_edges.union(roots), store)
    )


def _assign_cells(sets: DataFrame, store: Store) -> DataFrame:
    """Add a `cell` column that partitions sets by `key`, salting keys that exceed `CELL_TOKENS`."""
    n_cells = ceil(F.sum(col("n_shared") + SET_OVERHEAD) / CELL_TOKENS).alias("n_cells")
    hot_keys = (
        sets.groupBy("key")
        .agg(n_cells, count("*").alias("n_sets"))
        .filter("n_cells > 1")
    )
    sets = salted_join(sets, store(hot_keys), "key", "n_sets", "text_id", "left")
    salt = pmod(xxhash64("text_id", "key"), coalesce("n_cells", lit(1)))
    return sets.withColumn("cell", xxhash64("key", salt))


def _assign_candidate_tiles(
    sets: DataFrame, rule: JaccardThreshold, store: Store
) -> DataFrame:
    """Assign sets to tiles, with labels that differ only for the pairs each tile alone compares."""
    members = _tiles_by_prefix(
        _filter_linkable(sets).withColumn("label", col("text_id")), rule, store
    )
    return members.withColumn("label", expr("if(tile[0] = tile[1], text_id, cell)"))


def _tiles_by_prefix(
    sets: DataFrame, rule: JaccardThreshold, store: Store
) -> DataFrame:
    """Assign sets to tiles (pairs of cells) using prefix and positional filtering.

    A set is assigned to the tile of its own cell and another cell only if that cell has a set with
    a different label that shares a prefix token, early enough in both to reach the threshold.
    """
    prefix_length = col("n_shared") + 1 - _ceil_div(rule.percent * col("size"), 100)
    sets = sets.drop("min_hashes").withColumns(
        {
            "commonest": element_at("tokens", -1),
            "tokens": F.slice("tokens", 1, prefix_length.cast("int")),
        }
    )
    # Large groups get dedicated cells. Other sets are partitioned by their most frequent token.
    sets = _assign_cells(store(sets).withColumn("key", col("label")), store)
    key = when(isnull("n_cells"), col("commonest")).otherwise(col("label"))
    sets = _assign_cells(sets.withColumn("key", key).drop("n_cells", "n_sets"), store)
    postings = sets.select("*", posexplode("tokens").alias("position", "token"))
    postings = postings.withColumn("rest", col("n_shared") - col("position"))
    postings = postings.select("token", "cell", "text_id", "label", "size", "rest")

    candidates = postings.join(_cross_cell_postings(postings, store), ["token", "cell"])
    labels_differ = expr("other.first_label != label OR other.last_label != label")
    can_match = rule.links(
        least("rest", "other.most_rest"), candidates.size, col("other.least_size")
    )
    tile = sort_array(array("cell", "other.cell")).alias("tile")
    return (
        candidates.filter(labels_differ & can_match)
        .select(tile, "text_id", "label", "cell")
        .distinct()
    )


def _cross_cell_postings(postings: DataFrame, store: Store) -> DataFrame:
    """For each token and cell, summarise the posting list of every `other` cell to compare with.

    Cells that contain only the token's main label are never paired with each other. The cost of a
    huge group is therefore proportional to its size times the few similar sets outside it.
    """
    cell_stats = postings.groupBy("token", "cell").agg(
        count("*").alias("n_entries"),
        F.min("label").alias("first_label"),
        F.max("label").alias("last_label"),
        F.min("size").alias("least_size"),
        F.max("rest").alias("most_rest"),
    )
    token_stats = cell_stats.groupBy("token").agg(
        count("*").alias("n_lists"),
        max_by("first_label", struct("n_entries", "cell")).alias("main"),
        (F.min("first_label") != F.max("last_label")).alias("mixed"),
    )
    cell_stats = store(cell_stats.join(token_stats.filter("mixed"), "token"))
    summary = struct("cell", "first_label", "last_label", "least_size", "most_rest")
    all_cells = cell_stats.select("token", summary.alias("one"))
    outliers = cell_stats.filter("first_label != main OR last_label != main")
    outliers = outliers.select("token", "n_lists", summary.alias("odd"))
    symmetric_pairs = (
        "inline(array(struct(one.cell, odd AS other), struct(odd.cell, one AS other)))"
    )
    return salted_join(all_cells, outliers, "token", "n_lists", "one").selectExpr(
        "token", symmetric_pairs
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend + divisor - 1, lit(divisor))


def _join_tiles(
    members: DataFrame,
    sets: DataFrame,
    rule: JaccardThreshold,
    join_fn: Callable[[pa.Table, Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Attach each member's tokens, group by tile and apply `join_fn` to each tile."""

    def process_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "ascending"), ("text_id", "ascending")])
        tokens = rows["tokens"].combine_chunks()
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        return join_fn(
            rows, Tile(tokens.values.to_numpy(), offsets, rows["size"].to_numpy(), rule)
        )

    members_with_tokens = members.join(
        sets.select("text_id", "size", "tokens"), "text_id"
    )
    return members_with_tokens.groupBy("tile").applyInArrow(process_tile, schema)
