"""Exact Jaccard similarity self-join on word shingle sets, and near-duplicate clustering of the resulting links.

Words are split on whitespace, with A-Z lowercased. Prefix filtering (Chaudhuri et al., 2006) limits the candidates: two
sets can be similar only if their rarest shingles, their *prefixes*, overlap. Each prefix shingle is assigned an
*owner*, one of the sets that contain it. A set is shuffled once to each of its owners, where a prefix tree finds the
similar pairs (*links*). Pairs are never shuffled: each task emits only a link count and one representative per set.

Large clusters of near duplicates skip pairwise comparison. Jaccard distance is a metric, so all sets within half the
maximum distance of the cluster's consensus set, its *core*, are linked to each other and only need to be counted.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farreach.functions.columns import as_generated_column
from farreach.kernels.geometry import union_components
from farreach.limits import require_integer
from farreach.lineage import Measured, as_table, checkpoint, measure
from farreach.llm.batches import ddl_to_arrow_schema, flatten_lists
from farreach.llm.copies import find_duplicate_texts, deduplicate_texts, with_digests
from farreach.llm.prefix_tree import TokenSets
from farreach.llm.shingles import build_ordered_shingle_sets
from farreach.llm.text import digest, text_or_empty
from farreach.operators.components import connected_components
from farreach.operators.skew import lookup_join, repartition_for_compute

_ROW_BYTES = 64
_TOKENS_PER_SET = 512
_LINKS_SCHEMA = "node long, partner long, n_links long"


def find_near_duplicate_groups(
    documents: DataFrame,
    n_words: int = 5,
    percent: int = 80,
    tile_sets: int = 1024,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Link documents whose sets of ``n_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its connected
    component) and ``n_links`` (the number of other rows directly linked to it). A text shorter than ``n_words`` is a
    single shingle; a null text or one without words has no shingles and no links. Duplicate rows are linked to each
    other. ``component_id`` is null only if every id in the component is null.

    ``tile_sets`` (sets per slice) and ``block_bytes`` (bytes of text per block) only affect how work is partitioned.
    """
    hashed_docs = with_digests(documents)
    grouped = _group_distinct_texts(
        hashed_docs, n_words, percent, tile_sets, block_bytes
    ).drop("component")
    return lookup_join(
        hashed_docs.select("doc_id", "digest"), grouped, ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(size, 0) AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    n_words: int = 5,
    percent: int = 80,
    tile_sets: int = 1024,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Keep the lowest-id row of each group from ``find_near_duplicate_groups``, unchanged.

    Rows whose text has no words are always kept.
    """
    grouped = _group_distinct_texts(
        with_digests(documents), n_words, percent, tile_sets, block_bytes
    )
    linked = measure(
        grouped.filter("n_links > 0").select("digest", "component", "component_id")
    )
    rows = documents.select(
        F.struct("*").alias("row"),
        as_generated_column(digest(text_or_empty())).alias("digest"),
    )
    canonical = lookup_join(rows, linked, ["digest"]).filter(
        "row.doc_id <=> component_id"
    )
    canonical = canonical.groupBy("component").agg(
        F.min_by("row", "digest").alias("row")
    )
    return (
        lookup_join(rows, linked, ["digest"], "anti")
        .select("row")
        .union(canonical.select("row"))
        .select("row.*")
    )


def _group_distinct_texts(
    hashed_docs: DataFrame, n_words: int, percent: int, tile_sets: int, block_bytes: int
) -> DataFrame:
    """Cluster the distinct texts that contain at least one word.

    Returns ``digest``, ``size``, ``n_links``, ``component_id`` and ``component``, a unique key for the component.
    """
    int_params = {
        "n_words": n_words,
        "percent": percent,
        "tile_sets": tile_sets,
        "block_bytes": block_bytes,
    }
    for name, value in int_params.items():
        require_integer(name, value, 1)
    if percent > 100:
        raise ValueError(f"percent must be at most 100, not {percent}")
    corpus_bytes = (
        hashed_docs.agg(
            F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    texts = deduplicate_texts(hashed_docs, find_duplicate_texts(hashed_docs))
    sets = build_ordered_shingle_sets(
        texts, corpus_bytes, n_words, percent, block_bytes
    ).filter("size > 0")

    # Equal-sized sets that differ only in shingles unique to each have the same links. If they are also linked to each
    # other, like pages generated from one template, collapse them into a single node.
    is_collapsible = (100 + percent) * F.size("tokens").cast(
        "long"
    ) >= 2 * percent * F.col("size")
    signature = F.when(
        is_collapsible, digest(F.to_json(F.struct("size", "tokens")))
    ).otherwise(F.col("digest"))
    sets = as_table(sets.withColumn("signature", signature))
    collapsed = sets.filter(F.size("tokens") > 0).groupBy("signature", "size", "tokens")
    collapsed = collapsed.agg(
        F.sum("copies").alias("weight"), F.min("first_id").alias("lowest_id")
    )
    nodes = as_table(collapsed.withColumn("node", F.monotonically_increasing_id()))

    components = _label_components(
        nodes, checkpoint(_find_links(nodes, percent, tile_sets))
    )
    return lookup_join(
        sets.drop("tokens"), components, ["signature"], "left"
    ).selectExpr(
        "digest",
        "size",
        "coalesce(n_links, copies - 1) AS n_links",
        "coalesce(component_id, first_id) AS component_id",
        "coalesce(component, digest) AS component",
    )


def _find_links(nodes: DataFrame, percent: int, tile_sets: int) -> DataFrame:
    """Return rows of ``node``, a partial weighted link count ``n_links``, and a ``partner`` in the same component.

    Each of a node's links is counted in exactly one of its rows.
    """
    prefix_length = (
        F.size("tokens") - F.expr(f"int(({percent} * size + 99) div 100)") + 1
    )
    load = F.greatest(F.size("tokens") / _TOKENS_PER_SET, F.lit(1.0))
    prefixes = nodes.select(
        "node",
        load.alias("load"),
        F.explode(F.slice("tokens", 1, prefix_length)).alias("token"),
    )
    owners = prefixes.groupBy("token").agg(
        F.min("node").alias("owner"), F.count("*").alias("n_sets")
    )
    candidates = lookup_join(
        prefixes, owners.filter("n_sets > 1").drop("n_sets"), ["token"]
    ).groupBy("owner", "node", "load")
    candidates = checkpoint(candidates.agg(F.collect_list("token").alias("owned")))

    skewed_owners = candidates.groupBy("owner").agg(
        F.count("*").alias("n_sets"), F.sum("load").alias("total_load")
    )
    skewed_owners = measure(skewed_owners.filter(F.col("total_load") > tile_sets))
    if not skewed_owners.rows:
        single_slice = candidates.selectExpr(
            "*", "CAST(NULL AS long) AS core", "0 AS slice", "1 AS reach"
        )
        return _find_tile_links(single_slice, nodes, percent)

    skewed_candidates = lookup_join(candidates, skewed_owners, ["owner"])
    cores = measure(
        _find_dense_cores(skewed_candidates.join(nodes.hint("merge"), "node"), percent)
    )
    totals = cores.frame.groupBy("core").agg(
        F.min("node").alias("partner"), F.sum("weight").alias("total")
    )
    core_links = lookup_join(cores.frame, totals, ["core"]).selectExpr(
        "node", "partner", "total - weight AS n_links"
    )
    candidates = lookup_join(
        candidates, cores.derived(cores.frame.drop("weight")), ["node"], "left"
    )
    return _find_tile_links(
        _assign_slices(candidates, skewed_owners, tile_sets), nodes, percent
    ).unionByName(core_links)


def _find_dense_cores(members: DataFrame, percent: int) -> DataFrame:
    """Return ``node``, ``weight`` and ``core`` for the sets that are very close to a skewed owner's consensus set.

    The consensus set consists of the tokens that occur in more than half of the owner's sets.
    """
    exploded = members.select(
        "owner", "n_sets", "node", "size", "weight", F.explode("tokens").alias("token")
    )
    majority = (
        exploded.groupBy("owner", "n_sets", "token")
        .count()
        .filter("2 * count > n_sets")
    )
    consensus = majority.select(
        "owner",
        "token",
        F.count("*").over(Window.partitionBy("owner")).alias("usual_size"),
    )
    shared_tokens = lookup_join(exploded, consensus, ["owner", "token"]).drop("token")
    overlaps = shared_tokens.groupBy(*shared_tokens.columns).count()
    core_members = overlaps.filter(
        f"200 * count >= {100 + percent} * (size + usual_size - count)"
    )
    return core_members.groupBy("node", "weight").agg(
        F.max_by("owner", F.struct("n_sets", "owner")).alias("core")
    )


def _assign_slices(
    candidates: DataFrame, skewed_owners: Measured, tile_sets: int
) -> DataFrame:
    """Hash each candidate into a ``slice`` of its owner's sets, to be compared with the first ``reach`` slices.

    The sets in a skewed owner's largest core go into the last slices, which need not be compared with each other.
    """
    loads = (
        lookup_join(candidates, skewed_owners, ["owner"], "semi")
        .groupBy("owner", "core")
        .agg(F.sum("load").alias("load"))
    )
    main_core = F.max_by("core", F.when(F.col("core").isNotNull(), F.col("load"))).over(
        Window.partitionBy("owner")
    )
    in_main_core = F.coalesce(F.col("core") == F.col("main_core"), F.lit(False))

    def count_slices(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0)) / tile_sets)

    layouts = loads.withColumn("main_core", main_core).groupBy("owner", "main_core")
    layouts = layouts.agg(
        count_slices(~in_main_core).alias("n_outer"),
        count_slices(in_main_core).alias("n_inner"),
    )
    joined = lookup_join(candidates, layouts, ["owner"], "left").fillna(
        {"n_outer": 1, "n_inner": 0}
    )
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    node_hash = F.xxhash64("node")
    slice_id = F.when(in_main_core, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    return joined.withColumns(
        {
            "slice": slice_id,
            "reach": F.when(in_main_core, n_outer).otherwise(n_outer + n_inner),
        }
    )


def _find_tile_links(
    candidates: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Find links with one ``applyInArrow`` group per tile: a pair of an owner's slices that must be compared."""
    keys = ["owner", "low", "high"]
    tiles = candidates.filter("reach > 0").join(nodes.hint("merge"), "node")
    tiles = tiles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
    )
    tiles = tiles.withColumns(
        {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
    )
    # Give each set without a core a unique negative core id.
    core = F.coalesce("core", -1 - F.col("node")).alias("core")
    tiles = repartition_for_compute(
        tiles.select(*keys, "slice", core, "node", "size", "weight", "tokens", "owned"),
        keys,
    )
    link_fn = partial(_link_tile, percent=percent)
    schema = ddl_to_arrow_schema(_LINKS_SCHEMA)
    return tiles.groupBy(*keys).applyInArrow(
        lambda tile: pa.table(link_fn(tile), schema), _LINKS_SCHEMA
    )


def _link_tile(tile: pa.Table, percent: int) -> dict:
    """Find the links within one tile.

    Two sets can share several owners. To avoid double counting, only the owner of their first shared shingle counts
    the link.
    """
    node, size, weight, slices, core = (
        tile[name].to_numpy() for name in ("node", "size", "weight", "slice", "core")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    sets = TokenSets(*flatten_lists(tile["tokens"]), size)
    owned = sets.marks(flatten_lists(tile["owned"])[0])
    n_links = np.zeros(len(tile), np.int64)
    edges = [np.empty((2, 0), np.intp)]
    for row, neighbors in sets.similar(
        np.flatnonzero(slices == low), np.flatnonzero(slices == high), percent
    ):
        neighbors = neighbors[
            (core[neighbors] != core[row]) & ((neighbors > row) | (low != high))
        ]
        neighbors = neighbors[sets.first_shared_is_marked(row, neighbors, owned)]
        n_links[row] += weight[neighbors].sum()
        n_links[neighbors] += weight[row]
        edges.append(np.stack([np.full_like(neighbors, row), neighbors]))
    partner = union_components(np.arange(len(tile)), *np.concatenate(edges, axis=1))
    has_links = n_links > 0
    return {
        "node": node[has_links],
        "partner": node[partner[has_links]],
        "n_links": n_links[has_links],
    }


def _label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``signature`` with its ``n_links`` and the lowest signature and id in its connected component."""
    edges = links.filter("node != partner").selectExpr(
        "node AS source_id", "partner AS target_id"
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    with_roots = nodes.join(connected_components(edges), "node", "left").join(
        degrees, "node", "left"
    )
    with_roots = checkpoint(
        with_roots.selectExpr(
            "signature",
            "lowest_id",
            "coalesce(root, node) AS root",
            "coalesce(n_links, 0) + weight - 1 AS n_links",
        )
    )
    labels = with_roots.groupBy("root").agg(
        F.min("signature").alias("component"), F.min("lowest_id").alias("component_id")
    )
    return lookup_join(with_roots, labels, ["root"]).select(
        "signature", "n_links", "component", "component_id"
    )
