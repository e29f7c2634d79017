"""Near-duplicate document detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated into one node, which is indexed by each (coordinate, value).
2. Prefix filtering: each node sorts its posting lists from shortest to longest. Two nodes with enough collisions must
   share one of their first few lists, the prefix, so only those are merged (Li, Lu and Lu 2008). Boilerplate produces
   long lists, which fall outside the prefixes, and most nodes have so many singleton lists that they are dropped here.
3. Each node is compared with its hub, the most central node in its prefix lists. This connects a large group of
   near-duplicates with one comparison per member.
4. Lists that still have many unlinked members, such as pages sharing a template, are pruned: a member is removed if
   its set size and number of unshared shingles rule out a link to any other member.
5. The remaining unlinked members of each list are compared in tiles of bounded size. Pairs are only generated inside
   a task, and there is no cap on list length or on candidates per node.

Every link meets the collision threshold and is verified on the full shingle sets. The duplicate groups are the
connected components of these links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ringfence.functions.matrices import from_matrix
from ringfence.llm.arrays import (
    to_binary_array,
    from_binary_array,
    offsets_to_segment_ids,
)
from ringfence.llm.classes import skew_safe_lookup_join, with_component_id
from ringfence.llm.frames import (
    ROW_KEY,
    Columns,
    annotate,
    find_floods,
    collapse_hot_keys,
    map_batches,
    map_groups,
    row_key_columns,
)
from ringfence.llm.signatures import (
    SimilaritySettings,
    find_candidate_pairs,
    verify_candidate_pairs,
    hash_shingle_sets,
    build_shingle_sets,
    compute_signatures,
)
from ringfence.llm.texts import iter_text_blocks
from ringfence.operators.skew import (
    HotKeys,
    broadcast_or_salted_join,
    find_hot_keys,
    find_hot_keys_in_sample,
    probe,
    salted_join,
    with_frequency,
)
from ringfence.scratch import materialize_with_metrics, materialize_and_clean_shuffles

TILE = ["posting", "low", "high"]
BLOCK_NODES = 256
SHINGLES_PER_NODE = 2_000
# For posting lists up to this fraction of a block, comparing the members directly is cheaper than pruning first.
SMALL_LIST = 1 / 8


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Assign each row to a group of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` (whether the row
    has that id).

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle forms a single shingle; a
    null text or one without words has no shingles and matches nothing. Rows are matched on text, so a duplicate row is
    returned twice with the same result. Null ids sort last. Other columns are ignored, and empty input gives an empty
    result. ``block_nodes`` controls the tile size and does not affect the result.
    """
    return _assign_components(docs, similarity, block_nodes, find_floods(docs)).drop(
        *ROW_KEY
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns, deduplicated on id and text."""
    hot_keys = find_floods(docs)
    kept_keys = materialize_and_clean_shuffles(
        _assign_components(docs, similarity, BLOCK_NODES, hot_keys)
        .filter("kept")
        .select(*ROW_KEY)
    )
    keyed_docs = collapse_hot_keys(
        docs.select(*row_key_columns(), struct("*").alias("row")), hot_keys
    )
    return (
        keyed_docs.join(kept_keys.hint("shuffle_hash"), list(ROW_KEY), "semi")
        .dropDuplicates(list(ROW_KEY))
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, similarity: SimilaritySettings, block_nodes: int, floods: HotKeys
) -> DataFrame:
    texts = docs.select("doc_id", *row_key_columns(), "text")
    signatures = materialize_and_clean_shuffles(
        _with_signatures(texts, similarity).withColumn(
            "place", monotonically_increasing_id()
        )
    )
    nodes = materialize_and_clean_shuffles(_deduplicate_shingle_sets(signatures))
    probes = materialize_and_clean_shuffles(
        _with_shingles(
            materialize_and_clean_shuffles(_find_shared_postings(nodes, similarity)),
            collapse_hot_keys(texts, floods),
            similarity,
        )
    )

    prefix = F.slice("postings", 1, F.size("postings") - similarity.min_collisions + 1)
    prefix_entries = materialize_and_clean_shuffles(
        probes.select("node", "rarity", "n_shingles", prefix.alias("prefix"))
    )
    prefix_entries = prefix_entries.select(
        "node", "rarity", "n_shingles", posexplode("prefix").alias("rank", "posting")
    )
    hub_links = materialize_and_clean_shuffles(
        _link_to_hubs(prefix_entries, probes, similarity)
    )
    members = _prune_candidates(
        _get_posting_list_members(prefix_entries, hub_links),
        probes,
        similarity,
        block_nodes,
    )
    tile_links = _links_in_tiles(
        _assign_tiles(members, block_nodes), probes, similarity
    )

    components = with_component_id(
        nodes.select("node", "first_id", "digest"), hub_links.union(tile_links)
    )
    joined = skew_safe_lookup_join(
        signatures.drop("signature"), components, "digest", "place", "left"
    )
    component_id = coalesce("component_id", "doc_id")
    is_canonical = component_id.eqNullSafe(col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        *ROW_KEY,
    )


def _with_signatures(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def compute_signature_columns(block: pa.Array) -> Columns:
        shingles, offsets = build_shingle_sets(block, similarity.shingle_words)
        postings = compute_signatures(shingles, offsets, similarity.coordinates)
        return [
            np.diff(offsets),
            hash_shingle_sets(shingles, offsets),
            from_matrix(postings),
        ]

    return annotate(
        texts,
        compute_signature_columns,
        "n_shingles long, digest binary, signature array<long>",
    ).drop("text")


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with its smallest id and a representative row."""
    example = first(struct(*ROW_KEY, "n_shingles", "signature")).alias("example")
    distinct_sets = (
        signatures.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), example)
    )
    return distinct_sets.select(
        monotonically_increasing_id().alias("node"), "digest", "first_id", "example.*"
    )


def _find_shared_postings(
    nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return nodes that share enough posting lists with others, with those ``postings`` sorted by ascending length.

    ``rarity`` is the sum of the inverse lengths of a node's lists. It is lowest at the centre of a duplicate group.
    """

    def explode_postings(df: DataFrame) -> DataFrame:
        return df.select("node", explode("signature").alias("posting"))

    frequencies = with_frequency(
        explode_postings(nodes),
        "posting",
        find_hot_keys_in_sample(explode_postings(probe(nodes)), "posting"),
        ["node"],
    )
    shared_postings = (
        frequencies.filter(col("frequency") > 1)
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("frequency", "posting")))["posting"].alias(
                "postings"
            ),
            (F.sum(1 / col("frequency") - 1) + similarity.coordinates).alias("rarity"),
        )
    )
    return shared_postings.filter(F.size("postings") >= similarity.min_collisions).join(
        nodes.select("node", *ROW_KEY, "n_shingles"), "node"
    )


def _with_shingles(
    probes: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def compute_shingles(block: pa.Array) -> Columns:
        return [to_binary_array(*build_shingle_sets(block, similarity.shingle_words))]

    with_text = (
        texts.drop("doc_id")
        .join(probes.hint("shuffle_hash"), list(ROW_KEY))
        .dropDuplicates(list(ROW_KEY))
    )
    return annotate(with_text, compute_shingles, "shingles binary").drop(
        "text", "copies", *ROW_KEY
    )


def _link_to_hubs(
    prefix_entries: DataFrame, probes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return verified links from a node ``a`` to its hub ``b``, the most central node in its prefix lists."""

    def verify_pairs(batch: pa.RecordBatch) -> Iterator[Columns]:
        is_match = []
        for shingle_pair in zip(batch["shingles"], batch["hub_shingles"]):
            node_set, hub_set = (
                np.frombuffer(shingles.as_buffer(), np.uint64)
                for shingles in shingle_pair
            )
            is_match.append(
                similarity.is_met(
                    len(np.intersect1d(node_set, hub_set, assume_unique=True)),
                    len(node_set),
                    len(hub_set),
                )
            )
        yield [
            batch[name].filter(pa.array(is_match, pa.bool_()))
            for name in ("node", "hub")
        ]

    central_nodes = prefix_entries.groupBy("posting").agg(
        F.min(struct("rarity", "node")).alias("central")
    )
    hub_candidates = skew_safe_lookup_join(
        prefix_entries.select("posting", "node"), central_nodes, "posting", "node"
    )
    hubs = materialize_and_clean_shuffles(
        hub_candidates.groupBy("node")
        .agg(F.min("central")["node"].alias("hub"))
        .filter("hub != node")
    )
    node_features = probes.select("node", "postings", "shingles")
    hub_features = node_features.toDF("hub", "hub_postings", "hub_shingles")
    pairs = salted_join(
        hubs.join(node_features, "node"),
        hub_features,
        "hub",
        "inner",
        find_hot_keys(hubs, "hub"),
        ["node"],
    )
    candidate_pairs = pairs.filter(
        F.size(array_intersect("postings", "hub_postings")) >= similarity.min_collisions
    )
    return map_batches(
        candidate_pairs.select("node", "hub", "shingles", "hub_shingles"),
        verify_pairs,
        "a long, b long",
    )


def _get_posting_list_members(
    prefix_entries: DataFrame, hub_links: DataFrame
) -> DataFrame:
    """Return the members of each posting list.

    Members with the same ``label`` are already linked, and ``weight`` grows with the shingle count.
    """
    labelled = prefix_entries.join(
        hub_links.toDF("node", "hub"), "node", "left"
    ).select(
        "posting",
        "node",
        "n_shingles",
        col("rank").cast("long").alias("rank"),
        coalesce("hub", "node").alias("label"),
        ceil(col("n_shingles") / SHINGLES_PER_NODE).alias("weight"),
    )
    return materialize_and_clean_shuffles(labelled)


def _summarise_posting_lists(members: DataFrame, block_nodes: int) -> DataFrame:
    """Return each list's highest-weight label as ``core``, and the sizes of the core and the remainder in blocks."""
    label_weights = members.groupBy("posting", "label").agg(
        F.sum("weight").alias("weight")
    )
    return label_weights.groupBy("posting").agg(
        F.max(struct("weight", "label"))["label"].alias("core"),
        (F.max("weight") / block_nodes).alias("core_blocks"),
        ((F.sum("weight") - F.max("weight")) / block_nodes).alias("rest_blocks"),
    )


def _prune_candidates(
    members: DataFrame,
    probes: DataFrame,
    similarity: SimilaritySettings,
    block_nodes: int,
) -> DataFrame:
    """Remove members of long posting lists that cannot match any other label in the list. No links are lost.

    The intersection of two sets is limited to the shingles each has ``shared`` with another label, and their union
    includes the unshared (``own``) shingles of both. Each member is checked against the best-case values in its list.
    """
    long_lists = _summarise_posting_lists(members, block_nodes).filter(
        col("rest_blocks") > SMALL_LIST
    )
    long_lists, (n_long,) = materialize_with_metrics(
        long_lists.select("posting", lit(True).alias("is_long")), count("*")
    )
    if n_long == 0:
        return members
    flagged = broadcast_or_salted_join(members, long_lists, "posting", "left", ["node"])
    long_list_members = flagged.filter("is_long")
    long_list_members = materialize_and_clean_shuffles(
        long_list_members.join(
            _count_shared_shingles(
                long_list_members.select("node", "label").distinct(), probes
            ),
            "node",
        )
    )

    percent = similarity.percent
    size = col("n_shingles")
    n_shared = col("shared")
    # A link requires (100 + percent) * intersection >= percent * (size + other size), which bounds percent * other size.
    n_unshared = size - n_shared
    size_bound = (100 + percent) * n_shared - percent * size
    list_bounds = (
        long_list_members.groupBy("posting")
        .agg(F.min(n_unshared), F.min(size), F.max(size_bound))
        .toDF("posting", "own", "size", "reach")
    )
    passes_size_filter = (size_bound >= percent * col("size")) & (
        col("reach") >= percent * size
    )
    is_candidate = passes_size_filter & (
        (100 - percent) * n_shared >= percent * (n_unshared + col("own"))
    )
    candidates = (
        skew_safe_lookup_join(long_list_members, list_bounds, "posting", "node")
        .filter(is_candidate)
        .select(*members.columns)
    )
    return materialize_and_clean_shuffles(
        flagged.filter(isnull("is_long")).select(*members.columns).union(candidates)
    )


def _count_shared_shingles(nodes: DataFrame, probes: DataFrame) -> DataFrame:
    """Count each node's shingles that also occur under another label in ``nodes``. Nodes with none are omitted."""

    def explode_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        for block in iter_text_blocks(batch["shingles"]):
            shingles, offsets = from_binary_array(batch["shingles"][block], np.int64)
            yield [
                shingles,
                *(
                    batch[name][block].take(offsets_to_segment_ids(offsets))
                    for name in ("node", "label")
                ),
            ]

    shingle_sets = broadcast_or_salted_join(
        probes.select("node", "shingles"), nodes, "node", "inner", ["node"]
    )
    shingles = map_batches(
        shingle_sets, explode_shingles, "shingle long, node long, label long"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("several")
    )
    shared_shingles = broadcast_or_salted_join(
        shingles,
        shingle_flags.filter("several").select("shingle"),
        "shingle",
        "semi",
        ["node"],
    )
    return shared_shingles.groupBy("node").agg(count("*").alias("shared"))


def _assign_tiles(members: DataFrame, block_nodes: int) -> DataFrame:
    """Hash-partition each posting list into blocks, and replicate each member to the tiles (block pairs) of its block.

    Core blocks are not paired with each other, so a list with only core members produces no tiles.
    """
    list_stats = _summarise_posting_lists(members, block_nodes).withColumns(
        {name: ceil(name) for name in ("core_blocks", "rest_blocks")}
    )
    members = skew_safe_lookup_join(
        members, list_stats.filter("rest_blocks > 0"), "posting", "node"
    )

    in_core = col("label") == col("core")
    node_hash = xxhash64("node")
    rest_blocks = col("rest_blocks")
    block = when(in_core, rest_blocks + pmod(node_hash, "core_blocks")).otherwise(
        pmod(node_hash, rest_blocks)
    )
    partner_blocks = sequence(
        lit(0), rest_blocks + when(in_core, 0).otherwise(col("core_blocks")) - 1
    )
    replicated = members.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    low = least("block", "partner").alias("low")
    high = greatest("block", "partner").alias("high")
    return replicated.select("posting", low, high, "node", "label", "block", "rank")


def _links_in_tiles(
    tiles: DataFrame, probes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Filter each tile to members with enough collisions, then join their full shingle sets and verify the pairs."""
    min_collisions = similarity.min_collisions
    columns = tiles.columns

    def filter_candidates(tile: pa.RecordBatch) -> Iterator[Columns]:
        is_candidate = np.zeros(len(tile), bool)
        for row, matching_rows in find_candidate_pairs(
            tile, similarity.coordinates, min_collisions
        ):
            is_candidate[row] = is_candidate[matching_rows] = True
        if is_candidate.any():
            yield tile.select(columns).filter(is_candidate).columns

    def verify_pairs(tile: pa.RecordBatch) -> Iterator[Columns]:
        if links := list(verify_candidate_pairs(tile, similarity, min_collisions)):
            yield list(tile["node"].to_numpy()[np.transpose(links)])

    schema = ", ".join(f"{name} long" for name in columns)
    candidates = materialize_and_clean_shuffles(
        map_groups(
            tiles.join(probes.select("node", "postings"), "node"),
            TILE,
            filter_candidates,
            schema,
        )
    )
    with_sets = candidates.join(probes.select("node", "postings", "shingles"), "node")
    return materialize_and_clean_shuffles(
        map_groups(with_sets, TILE, verify_pairs, "a long, b long")
    )
