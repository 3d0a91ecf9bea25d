"""Self-join of documents on the Jaccard similarity of their word shingles, using T-occurrence search.

1. Build each shingle's posting list over the whole corpus. Drop single-document lists and merge
   identical lists into one weighted list. Most documents share too few shingles and can be pruned.
2. Collapse equivalent documents (same size and posting lists) into one node, since they are equally
   similar to every other document. This covers exact duplicates and pages generated from one template.
3. Apply prefix filtering: similar documents must share a list that is among the shortest of each.
   Assign each node to the cells of its shortest lists, where a list's cell is its smallest document
   id, unless the remaining weight is too low to match any candidate. Split large cells into blocks,
   with one or two blocks per task.
4. Use DivideSkip to find the documents that reach the required overlap. Each link is counted in exactly
   one cell, and tasks emit link counts and spanning forest edges instead of materializing pairs.

Counting the links among n distinct near-duplicates requires comparing every pair of blocks. Finding
only the components is cheaper: within-block searches connect most of a skewed cell in linear time, and
nodes in its largest component ("settled") are then compared only with the remaining ("open") nodes.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    contains_hashes,
    list_sizes,
    list_values,
    sizes_to_offsets,
    run_ids,
    find_indices,
    concat_ranges,
    run_offsets,
    mix64,
)
from starloom.llm.buckets import (
    FrequentNgrams,
    BucketBatches,
    distinct_postings,
    find_duplicate_hash_indices,
    compute_ngram_stats,
)
from starloom.llm.components import connected_components
from starloom.llm.corpus import Columns, select_unique_records, map_chunks, map_groups
from starloom.llm.divide_skip import InvertedIndex
from starloom.llm.words import TokenizedTexts
from starloom.operators.joins import join_lookup
from starloom.session import materialize

POSTINGS_PER_BUCKET = 1_000_000
DOCUMENTS_PER_BLOCK = 400
LISTS_PER_BLOCK = 200_000
# Number of salted splits of a skewed cell into blocks. Each split connects the blocks of the others.
SETTLING_DEALS = 2


def similarity_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets meet the Jaccard ``similarity`` threshold and find connected components.

    A shingle set holds the 64-bit hashes of the distinct ``shingle_words``-word n-grams of the full,
    ASCII-lowercased text; a shorter text is a single shingle. Returns one row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component) and
    ``n_links`` (the number of other documents it links to, including exact duplicates). If
    ``count_links`` is false, ``n_links`` is omitted and the same components are computed more cheaply.

    The threshold is inclusive. A text that is null or has no words has an empty set and no links.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be above 0 and at most 1"
        )
    limit = Fraction(similarity).limit_denominator(1_000_000)
    texts = select_unique_records(documents, "text")
    stats = compute_ngram_stats(texts, partial(_hash_shingles, size=shingle_words))
    sizes = stats.sizes.withColumnRenamed("n_distinct", "n_shingles")

    shared_lists = _find_shared_posting_lists(
        texts, shingle_words, stats.frequent, stats.buckets(POSTINGS_PER_BUCKET)
    )
    candidates = materialize(
        shared_lists.join(sizes, "doc_id")
        .filter(_meets_threshold(F.col("n_shared"), F.col("n_shingles"), limit))
        .withColumn(
            "profile", F.unhex(F.sha2(F.to_json(F.struct("n_shingles", "lists")), 256))
        )
    )
    nodes = materialize(
        candidates.groupBy("profile", "n_shingles", "n_shared").agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("n_twins"),
            F.any_value("lists").alias("lists"),
        )
    )
    members = _assign_cell_members(nodes, limit)
    forest = (
        _search(_expand_block_pairs(members), nodes, limit)
        if count_links
        else _build_spanning_forest(members, nodes, limit)
    )

    linked = candidates.select("doc_id", "profile").join(
        _get_profile_components(nodes, forest, limit), "profile"
    )
    components = sizes.join(linked, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )
    return components if count_links else components.drop("n_links")


def _meets_threshold(
    overlap: Column | np.ndarray, total: Column | np.ndarray, limit: Fraction
) -> Column | np.ndarray:
    """Check ``overlap / total >= limit`` using integer arithmetic."""
    return overlap * limit.denominator >= total * limit.numerator


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    counts = np.minimum(words.counts, np.maximum(words.counts - size + 1, 1))
    lengths = np.repeat(np.minimum(words.counts, size), counts)
    return words.ngram_hashes(
        concat_ranges(words.offsets[:-1], counts), lengths
    ), run_ids(counts)


def _find_shared_posting_lists(
    texts: DataFrame, size: int, frequent: FrequentNgrams, n_buckets: int
) -> DataFrame:
    """Return each document's shared posting ``lists``, shortest first, and their total weight ``n_shared``."""

    def bucket_postings(chunk: pa.RecordBatch) -> Columns:
        shingles, rows = distinct_postings(*_hash_shingles(chunk["text"], size))
        doc_ids = chunk["doc_id"].to_numpy()[rows]
        batches = BucketBatches(
            np.where(
                contains_hashes(frequent.hashes, shingles), mix64(doc_ids), shingles
            )
            % n_buckets
        )
        return {
            "bucket": batches.buckets,
            "shingles": batches.lists(shingles),
            "doc_ids": batches.lists(doc_ids),
        }

    postings = map_chunks(
        texts, bucket_postings, "bucket long, shingles array<long>, doc_ids array<long>"
    )
    summarize = partial(_summarize_posting_lists, frequent=frequent)
    entries = map_groups(
        postings,
        ["bucket"],
        summarize,
        "doc_id long, length long, name long, cell long, weight long",
    )
    return (
        entries.repartition("doc_id")
        .groupBy("doc_id", "length", "name", "cell")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("length", "name", "cell", "weight"))
            ).alias("lists"),
            F.sum("weight").alias("n_shared"),
        )
    )


def _summarize_posting_lists(batches: pa.Table, frequent: FrequentNgrams) -> Columns:
    """Return one row per document and shared posting list in a bucket. A list's ``name`` is a hash of its doc ids."""
    shingles = list_values(batches["shingles"])
    is_shared = contains_hashes(frequent.hashes, shingles)
    is_shared[find_duplicate_hash_indices(shingles)] = True
    shared_indices = np.flatnonzero(is_shared)[np.argsort(shingles[is_shared])]
    shingles = shingles[shared_indices]
    doc_ids = list_values(batches["doc_ids"])[shared_indices]

    offsets = run_offsets(shingles)
    list_ids = run_ids(np.diff(offsets))
    lengths = np.diff(offsets)
    list_hashes = np.add.reduceat(mix64(doc_ids), offsets[:-1])
    cells = np.minimum.reduceat(doc_ids, offsets[:-1])
    # A frequent shingle's list is spread over all buckets, so use corpus-wide statistics to keep them consistent.
    frequent_indices = find_indices(frequent.hashes, shingles[offsets[:-1]])
    for values, stats in (
        (lengths, frequent.counts),
        (list_hashes, frequent.hashes),
        (cells, frequent.first_ids),
    ):
        values[frequent_indices >= 0] = stats[frequent_indices[frequent_indices >= 0]]

    order = np.lexsort((list_hashes[list_ids], doc_ids))
    entry_offsets = run_offsets(doc_ids[order], list_hashes[list_ids[order]])
    doc_ids = doc_ids[order[entry_offsets[:-1]]]
    list_ids = list_ids[order[entry_offsets[:-1]]]
    return {
        "doc_id": doc_ids,
        "length": lengths[list_ids],
        "name": list_hashes[list_ids],
        "cell": cells[list_ids],
        "weight": np.diff(entry_offsets),
    }


def _with_cell_stats(df: DataFrame, **figures: Column) -> DataFrame:
    cell_stats = df.groupBy("cell").agg(
        *(agg_expr.alias(name) for name, agg_expr in figures.items())
    )
    return join_lookup(df, cell_stats, ["cell"], "inner")


def _n_blocks(condition: Column) -> Column:
    """Return the number of blocks needed for the nodes in a cell that satisfy ``condition``."""
    n_lists = F.sum(F.when(condition, F.col("n_lists")))
    return F.ceil(
        F.greatest(
            F.count_if(condition) / DOCUMENTS_PER_BLOCK, n_lists / LISTS_PER_BLOCK
        )
    )


def _assign_cell_members(nodes: DataFrame, limit: Fraction) -> DataFrame:
    """Return one row per node and cell in which it may have a link.

    ``is_open`` marks nodes that still need to be compared with every other node in the cell.
    """
    prefix_cells = _with_cell_stats(
        materialize(_get_prefix_cells(nodes, limit)), smallest=F.min("n_shingles")
    )
    min_union = F.col("n_shingles") + F.col("smallest") - F.col("most_overlap")
    candidates = prefix_cells.filter(
        _meets_threshold(F.col("most_overlap"), min_union, limit)
    )
    return candidates.select(
        "cell",
        "node",
        "n_shingles",
        "n_lists",
        "n_shortest",
        F.lit(True).alias("is_open"),
    )


def _expand_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member to every block pair ``low <= high`` that contains it and has at least one open block."""
    is_open = F.col("is_open")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    node_hash = F.xxhash64("node")
    n_pairs = F.when(is_open, n_open + n_settled).otherwise(n_open)
    return (
        _with_cell_stats(
            members,
            n_nodes=F.count("*"),
            n_open=_n_blocks(is_open),
            n_settled=_n_blocks(~is_open),
        )
        .filter("n_nodes > 1 AND n_open > 0")
        .withColumn(
            "block",
            F.when(is_open, F.pmod(node_hash, n_open)).otherwise(
                n_open + F.pmod(node_hash, n_settled)
            ),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_pairs - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def _build_spanning_forest(
    members: DataFrame, nodes: DataFrame, limit: Fraction
) -> DataFrame:
    """Build a spanning forest of the similarity graph, skipping comparisons between nodes known to be connected."""
    members = materialize(
        _with_cell_stats(members, n_blocks=_n_blocks(F.col("is_open")))
    )
    skewed_members = members.filter(F.col("n_blocks") > SETTLING_DEALS)
    if skewed_members.isEmpty():
        return _search(_expand_block_pairs(members), nodes, limit)

    block = F.col("deal") * F.col("n_blocks") + F.pmod(
        F.xxhash64("node", "deal"), "n_blocks"
    )
    salted = skewed_members.withColumn(
        "deal", F.explode(F.lit(list(range(SETTLING_DEALS))))
    )
    block_forest = _search(
        salted.withColumns(dict.fromkeys(("block", "low", "high"), block)), nodes, limit
    )

    with_roots = members.join(
        connected_components(block_forest.select("node", "root")), "node", "left"
    )
    with_roots = materialize(with_roots.withColumn("root", F.coalesce("root", "node")))
    component_sizes = (
        with_roots.filter(F.col("n_blocks") > SETTLING_DEALS)
        .groupBy("cell", "root")
        .count()
    )
    largest = component_sizes.groupBy("cell").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest")
    )
    members = join_lookup(with_roots, largest, ["cell"]).withColumn(
        "is_open", ~F.col("root").eqNullSafe(F.col("largest"))
    )
    return block_forest.unionByName(_search(_expand_block_pairs(members), nodes, limit))


def _search(blocks: DataFrame, nodes: DataFrame, limit: Fraction) -> DataFrame:
    """Search each block pair and return its linked nodes with their ``root`` and the ``n_links`` counted there.

    Near-duplicates compress well, so adaptive query execution would coalesce many expensive searches
    into one task. An explicit partition count prevents that.
    """
    pair_keys = ("cell", "low", "high")
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_nodes = (
        blocks.select(*pair_keys, "block", "node", "n_shingles", "n_shortest")
        .join(nodes.select("node", "n_twins", "lists"), "node")
        .repartition(n_partitions, *pair_keys)
    )
    search = partial(_search_blocks, limit=limit)
    return materialize(
        map_groups(block_nodes, pair_keys, search, "node long, root long, n_links long")
    )


def _get_prefix_cells(nodes: DataFrame, limit: Fraction) -> DataFrame:
    """Return the cells of each node's prefix (its ``n_shortest`` lists) with an overlap upper bound, ``most_overlap``.

    A link is counted in the cell of the first list its nodes share, so only that list and later ones can overlap.
    """

    def extract_cells(chunk: pa.RecordBatch) -> Columns:
        n_lists = list_sizes(chunk["lists"])
        sizes = chunk["n_shingles"].to_numpy()
        rows = run_ids(n_lists)
        cum_weights = sizes_to_offsets(list_values(chunk["lists"], "weight"))
        suffix_sums = cum_weights[np.cumsum(n_lists)][rows] - cum_weights[:-1]
        in_prefix = _meets_threshold(suffix_sums, sizes[rows], limit)
        rows = rows[in_prefix]
        suffix_sums = suffix_sums[in_prefix]
        cells = list_values(chunk["lists"], "cell")[in_prefix]
        order = np.lexsort((cells, rows))
        first_indices = order[run_offsets(rows[order], cells[order])[:-1]]
        return {
            "node": chunk["node"].take(rows[first_indices]),
            "n_shingles": sizes[rows[first_indices]],
            "n_lists": n_lists[rows[first_indices]],
            "n_shortest": np.bincount(rows)[rows[first_indices]],
            "cell": cells[first_indices],
            "most_overlap": suffix_sums[first_indices],
        }

    schema = "node long, n_shingles long, n_lists long, n_shortest long, cell long, most_overlap long"
    return map_chunks(
        nodes.select("node", "n_shingles", "lists"), extract_cells, schema, "lists"
    )


def _search_blocks(group: pa.Table, limit: Fraction) -> Columns:
    """Match each node against the smaller nodes of the other block, or of its own block if there is only one.

    Nodes are indexed by block and then by size. On size ties, the earlier node is treated as smaller.
    """
    group = group.sort_by(
        [(name, "ascending") for name in ("block", "n_shingles", "node")]
    )
    cell, low, high = (group[name][0].as_py() for name in ("cell", "low", "high"))
    nodes, sizes, doc_counts, prefix_lengths, blocks = (
        group[name].to_numpy()
        for name in ("node", "n_shingles", "n_twins", "n_shortest", "block")
    )
    list_hashes, cells, weights = (
        list_values(group["lists"], field) for field in ("name", "cell", "weight")
    )
    offsets = sizes_to_offsets(list_sizes(group["lists"]))
    records = run_ids(list_sizes(group["lists"]))
    tokens = np.unique(list_hashes, return_inverse=True)[1]
    index = InvertedIndex(tokens, records, len(nodes))

    stride = sizes.max() + 1
    keys = (blocks != low) * stride + sizes
    target_base = (blocks != high) * stride
    min_sizes = -(-sizes * limit.numerator // limit.denominator)
    starts = np.searchsorted(keys, target_base + min_sizes)
    stops = (
        np.arange(len(nodes))
        if low == high
        else np.searchsorted(keys, target_base + sizes + (blocks == high))
    )

    n_links = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    for query in np.flatnonzero(starts < stops):
        query_slice = slice(offsets[query], offsets[query + 1])
        size = int(sizes[query])
        candidates = range(starts[query], stops[query])
        min_overlap = math.ceil(
            (size + int(sizes[candidates.start])) * limit / (1 + limit)
        )
        matches, overlaps = index.search(
            tokens[query_slice], weights[query_slice], min_overlap, candidates
        )
        matches = matches[
            _meets_threshold(overlaps, size + sizes[matches] - overlaps, limit)
        ]
        if len(matches):
            first_common = index.first_having(
                tokens[query_slice][: prefix_lengths[query]], matches
            )
            cell_matches = matches[cells[query_slice][first_common] == cell]
            n_links[query] += doc_counts[cell_matches].sum()
            n_links[cell_matches] += doc_counts[query]
            roots_to_merge = np.append(roots[matches], roots[query])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    is_linked = np.isin(roots, roots[roots != nodes])
    return {
        "node": nodes[is_linked],
        "root": roots[is_linked],
        "n_links": n_links[is_linked],
    }


def _get_profile_components(
    nodes: DataFrame, forest: DataFrame, limit: Fraction
) -> DataFrame:
    """Return the component id and link count of each ``profile`` that has links.

    Documents with the same profile overlap in exactly their ``n_shared`` shingles.
    """
    has_internal_links = _meets_threshold(
        F.col("n_shared"), 2 * F.col("n_shingles") - F.col("n_shared"), limit
    )
    n_internal_links = F.when(has_internal_links, F.col("n_twins") - 1).otherwise(0)
    return (
        nodes.join(
            forest.groupBy("node").agg(F.sum("n_links").alias("outer_links")),
            "node",
            "left",
        )
        .join(connected_components(forest.select("node", "root")), "node", "left")
        .filter((n_internal_links > 0) | F.col("outer_links").isNotNull())
        .select(
            "profile",
            F.coalesce("root", "node").alias("component_id"),
            (n_internal_links + F.zeroifnull("outer_links")).alias("n_links"),
        )
    )
