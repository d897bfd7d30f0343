"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

Links (pairs of similar documents) are found by T-occurrence searches over inverted indexes of bounded size. Spark
assigns documents to searches in four stages, none of which loses a link:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Filter out documents that share too few shingles with the rest of the corpus. This removes most documents.
3. Assign each remaining document to a leader, the most central document that shares one of its rarest shingles, and
   search among that leader's followers. This connects almost all of a near-duplicate group in work linear in its size.
4. Search the pairs that are still unconnected and pass the prefix and positional filters.

Searches skip documents that are already connected, so all pairs within a group are only returned on request.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64

from tripmesh.functions.sql import extend, summarize
from tripmesh.llm.divide_skip import InvertedIndex
from tripmesh.llm.findings import (
    broadcast_if_small,
    has_unique_keys,
    deduplicate_by_key,
)
from tripmesh.llm.shingles import shingle_sets
from tripmesh.llm.texts import iter_bounded_batches
from tripmesh.operators.components import connected_components
from tripmesh.operators.lookup import lookup_join, salted_join
from tripmesh.session import store

DOCUMENTS_PER_SEARCH = 64

# The prefilter extends the standard prefix by this fraction of the set size, so it can require multiple matches.
_EXTRA_PREFIX_FRACTION = Fraction(1, 10)
_LINKS_SCHEMA = "a bigint, b bigint, similarity double"


@dataclass(frozen=True)
class NearDuplicates:
    """The result of `jaccard_join`.

    Attributes:
        groups: One row per document with its key, `n_shingles`, `representative_id` (minimum key with the same
            shingle set) and `component_id` (minimum key in its connected component). With `all_links`, also includes
            `n_links`, the number of other documents it links to.
        links: Pairs of representatives `a` and `b` with their `similarity`. Contains enough links to connect each
            component, or every link with `all_links`.
    """

    groups: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    all_links: bool = False,
    documents_per_search: int = DOCUMENTS_PER_SEARCH,
) -> NearDuplicates:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text that is null or has no words produces an empty set and never matches. Keys must be integers. Rows with the
    same key are deduplicated by keeping the maximum text, and rows with a null key are dropped. Shingles are compared
    by 64-bit hash, and the threshold is evaluated with exact arithmetic.

    Args:
        all_links: Return every link within each component. The link count can be quadratic in the component size.
        documents_per_search: Approximate number of documents a task indexes at a time. Does not affect the groups.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_key(docs, key, text)

    members = _assign_representatives(_build_shingle_sets(texts, shingle_words))
    duplicate_ids = broadcast_if_small(
        members.filter("id != representative").select("id")
    )
    candidate_ids = _prefilter_candidates(
        _build_shingle_sets(texts.join(duplicate_ids, "id", "anti"), shingle_words),
        members,
        min_similarity,
    )
    sets = store(
        _build_shingle_sets(
            texts.join(broadcast_if_small(candidate_ids), "id", "semi"), shingle_words
        )
    )
    prefixes = _build_prefixes(sets, min_similarity)

    links = _run_searches(
        _assign_searches_by_leader(prefixes, documents_per_search), sets, min_similarity
    )
    components = connected_components(links).toDF("id", "component")
    assignments = _assign_searches_across_components(
        prefixes, components, documents_per_search
    )
    links = links.unionByName(
        cross_component_links := _run_searches(assignments, sets, min_similarity)
    )
    if not cross_component_links.isEmpty():
        components = connected_components(links)

    components = components.toDF("representative", "component")
    columns = [
        "n AS n_shingles",
        "representative AS representative_id",
        "nvl(component, representative) AS component_id",
    ]
    if all_links:
        candidates = components.selectExpr(
            "representative AS id",
            "component AS hub",
            "explode(array(true, false)) AS indexed",
        )
        assignments = _assign_searches_by_grid(
            store(extend(candidates, component="id")), documents_per_search
        )
        links = _run_searches(
            assignments, sets, min_similarity, skip_connected=False
        ).distinct()
        members = _with_link_counts(members, links)
        columns = [*columns, "n_links"]
    groups = lookup_join(members, components, ["representative"], "left").selectExpr(
        "id", *columns
    )
    return NearDuplicates(groups.withColumnRenamed("id", key), links)


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Keep the row with the minimum key in each near-duplicate group, leaving the schema unchanged.

    Rows are linked as in `jaccard_join`, and a row is only dropped if it links to another. Rows with duplicate or null
    keys are evaluated on their own text. Null keys sort last, and ties are broken by a hash of the row.
    """
    if not has_unique_keys(docs, key):
        return _drop_by_surrogate_key(docs, key, text, shingle_words, threshold)
    groups = jaccard_join(docs, key, text, shingle_words, threshold).groups.toDF(
        "id", "n", "representative", "lowest"
    )
    duplicate_ids = broadcast_if_small(groups.filter("id != lowest").select("id"))
    return docs.join(duplicate_ids, docs[key] == duplicate_ids["id"], "anti")


def _drop_by_surrogate_key(
    docs: DataFrame, key: str, text: str, shingle_words: int, threshold: float
) -> DataFrame:
    """Drop near duplicates using surrogate keys, which are materialized so that task retries cannot change them."""
    precedence = struct(
        isnull(key), col(key).alias("key"), xxhash64(struct("*").cast("string"))
    )
    packed = docs.select(struct("*").alias("row"), precedence.alias("precedence"))
    keyed_rows = store(extend(packed, id="monotonically_increasing_id()"))
    texts = keyed_rows.select("id", col("row")[text].alias("text"))
    groups = jaccard_join(texts, "id", "text", shingle_words, threshold).groups
    retained_ids = summarize(
        groups.join(keyed_rows.drop("row"), "id"),
        ["component_id"],
        id="min_by(id, precedence)",
    )
    return keyed_rows.join(
        broadcast_if_small(retained_ids.select("id")), "id", "semi"
    ).select("row.*")


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's `shingles`, sorted by hash, and their count `n`."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "shingles": shingle_sets(batch["text"], shingle_words),
                }
            )

    return extend(
        texts.mapInArrow(compute_shingles, "id bigint, shingles array<bigint>"),
        n="bigint(size(shingles))",
    )


def _ceil_fraction_sql(count_sql: str, fraction: Fraction) -> str:
    """Return a SQL expression for `ceil(count_sql * fraction)` in integer arithmetic."""
    return f"(({count_sql} * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator})"


def _assign_representatives(sets: DataFrame) -> DataFrame:
    digests = store(
        sets.selectExpr(
            "id", "n", "xxhash64(shingles) AS low", "xxhash64(n, shingles) AS high"
        )
    )
    duplicate_groups = summarize(
        digests.filter("n > 0"), ["low", "high"], lowest="min(id)", copies="count(*)"
    ).filter("copies > 1")
    members = lookup_join(digests, duplicate_groups, ["low", "high"], "left")
    return store(
        members.selectExpr("id", "n", "coalesce(lowest, id) AS representative")
    )


def _prefilter_candidates(
    sets: DataFrame, members: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the IDs of representatives that may have a link, using an extended prefix filter.

    The threshold bounds how many of a set's shingles a matching set can lack, so their first k common shingles lie
    within that bound plus k positions in each set. Counting the shingles unique to one prefix needs no join on
    shingle, which avoids hot keys.
    """
    min_overlap_sql = _ceil_fraction_sql("n", min_similarity)
    prefix_length_sql = f"int(least(n, n - {min_overlap_sql} + {_ceil_fraction_sql('n', _EXTRA_PREFIX_FRACTION)}))"
    postings = sets.selectExpr(
        "id", f"explode(slice(shingles, 1, {prefix_length_sql})) AS shingle"
    )
    id_ranges = summarize(postings, ["shingle"], id="min(id)", last="max(id)")
    unique_counts = summarize(id_ranges.filter("id = last"), ["id"], private="count(*)")
    representatives = members.filter("id = representative AND n > 0").join(
        unique_counts, "id", "left"
    )
    return representatives.filter(
        f"{prefix_length_sql} - coalesce(private, 0) >= {_ceil_fraction_sql(min_overlap_sql, _EXTRA_PREFIX_FRACTION)}"
    ).select("id")


def _build_prefixes(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return each document's prefix: every `shingle` that could be the rarest one shared with a matching set.

    `reach` is the maximum size of that matching set, given the number of remaining shingles. `centrality` is the mean
    frequency of all the document's shingles, which is highest for the least edited of many near duplicates.
    """
    postings = sets.selectExpr("id", "n", "explode(shingles) AS shingle")
    frequencies = summarize(postings, ["shingle"], frequency="count(*)").filter(
        "frequency > 1"
    )
    shared_shingles = summarize(
        salted_join(postings, frequencies, ["shingle"]).repartition("id"),
        ["id", "n"],
        ranked="sort_array(collect_list(struct(frequency, shingle))).shingle",
        centrality="sum(frequency) / n",
    )
    slack_sql = f"int(size(ranked) - {_ceil_fraction_sql('n', min_similarity)})"
    prefixes = extend(
        shared_shingles.filter(f"{slack_sql} >= 0"),
        shingle=f"slice(ranked, 1, {slack_sql} + 1)",
    )
    max_match_size_sql = f"(size(ranked) - place) * {min_similarity.numerator + min_similarity.denominator}L div {min_similarity.numerator} - n"
    return store(
        extend(
            prefixes, reach=f"transform(shingle, (_, place) -> {max_match_size_sql})"
        ).drop("ranked")
    )


def _entries(prefixes: DataFrame) -> DataFrame:
    """Explode each prefix into one row per shingle."""
    return prefixes.selectExpr(
        "* EXCEPT (shingle, reach)", "inline(arrays_zip(shingle, reach))"
    )


def _assign_searches_by_leader(
    prefixes: DataFrame, documents_per_search: int
) -> DataFrame:
    """Assign each leader's followers to a search, splitting large groups and replicating the leader to each part."""
    entries = _entries(prefixes)
    leaders = summarize(
        entries, ["shingle"], leader="max(struct(centrality, id))", holders="count(*)"
    )
    candidate_leaders = salted_join(entries, leaders.filter("holders > 1"), ["shingle"])
    followers = store(
        summarize(candidate_leaders, ["id"], hub="max(leader).id").filter("id != hub")
    )
    partition_counts = summarize(
        followers, ["hub"], parts=f"ceil(count(*) / {documents_per_search})"
    )
    assignments = lookup_join(followers, partition_counts, ["hub"]).selectExpr(
        "id", "hub", "pmod(xxhash64(id), parts) AS part"
    )
    assignments = assignments.union(
        partition_counts.selectExpr("hub", "hub", "explode(sequence(0, parts - 1))")
    )
    return extend(assignments, component="id", indexed="true", asks="true")


def _assign_searches_across_components(
    prefixes: DataFrame, components: DataFrame, documents_per_search: int
) -> DataFrame:
    """Assign searches covering every link that could still merge two components, indexing each pair's smaller set.

    Prefix entries are aggregated by shingle and component before the self-join, so documents in the same component
    are never paired here.
    """
    entries = _entries(
        extend(
            lookup_join(prefixes, components, ["id"], "left"),
            component="coalesce(component, id)",
        )
    )
    bound_aggs = {
        "smallest": "min(n)",
        "reach": "max(reach)",
        "indexable": "bool_or(reach >= n)",
    }
    component_bounds = store(summarize(entries, ["shingle", "component"], **bound_aggs))
    targets = component_bounds.filter("indexable").selectExpr(
        "shingle", "struct(component, smallest, reach) AS target"
    )
    component_pairs = salted_join(component_bounds, targets, ["shingle"]).filter(
        "component != target.component AND smallest <= target.reach AND target.smallest <= reach"
    )
    pair_sides = component_pairs.selectExpr(
        "shingle",
        "target.component AS hub",
        """stack(2, component, false, target.smallest, target.reach, target.component, true, smallest, reach)
            AS (component, indexed, other_n, other_reach)""",
    )
    match_bounds = summarize(
        pair_sides,
        ["shingle", "component", "hub", "indexed"],
        other_n="min(other_n)",
        other_reach="max(other_reach)",
    )
    candidates = lookup_join(entries, match_bounds, ["shingle", "component"]).filter(
        "n <= other_reach AND other_n <= reach"
    )
    return _assign_searches_by_grid(
        store(candidates.select("id", "component", "hub", "indexed").distinct()),
        documents_per_search,
    )


def _assign_searches_by_grid(
    candidates: DataFrame, documents_per_search: int
) -> DataFrame:
    """Partition each `hub` into a grid of bounded-size searches covering every `indexed`/non-indexed pair."""
    grids = summarize(
        candidates,
        ["hub"],
        height=f"ceil(count_if(indexed) / {documents_per_search})",
        width=f"ceil(count_if(NOT indexed) / {documents_per_search})",
    )
    row_cells_sql = "transform(sequence(0, width - 1), column -> pmod(xxhash64(id), height) * width + column)"
    column_cells_sql = "transform(sequence(0, height - 1), row -> row * width + pmod(xxhash64(id), width))"
    assignments = lookup_join(candidates, grids.dropna(), ["hub"])
    return extend(
        assignments,
        part=f"explode(IF(indexed, {row_cells_sql}, {column_cells_sql}))",
        asks="NOT indexed",
    )


def _run_searches(
    assignments: DataFrame,
    sets: DataFrame,
    min_similarity: Fraction,
    skip_connected: bool = True,
) -> DataFrame:
    """Run one search per `hub` and `part`, matching query documents (`asks`) against the `indexed` documents."""

    def search_partition(partition: pa.Table) -> pa.Table:
        return _find_links(partition.sort_by("id"), min_similarity, skip_connected)

    assigned_sets = salted_join(
        store(assignments.select("id", "hub", "part", "component", "indexed", "asks")),
        sets,
        ["id"],
    )
    return store(
        assigned_sets.groupBy("hub", "part").applyInArrow(
            search_partition, _LINKS_SCHEMA
        )
    )


def _with_link_counts(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add `n_links`, counting a document's exact duplicates and all documents with a representative linked to its own."""
    group_sizes = summarize(members, ["representative AS b"], copies="count(*)")
    symmetric_links = links.selectExpr("stack(2, a, b, b, a) AS (a, b)").union(
        group_sizes.select("b", "b")
    )
    link_counts = summarize(
        lookup_join(symmetric_links, group_sizes, ["b"]),
        ["a AS representative"],
        n_links="sum(copies) - 1",
    )
    return lookup_join(members, link_counts, ["representative"])


def _find_links(
    partition: pa.Table, min_similarity: Fraction, skip_connected: bool
) -> pa.Table:
    ids, sizes, is_indexed, is_query = (
        partition[name].to_numpy() for name in ("id", "n", "indexed", "asks")
    )
    components = partition["component"].to_numpy().copy()
    sets = partition["shingles"].combine_chunks()
    set_ids = sets.value_parent_indices().to_numpy()
    _, shingles, frequencies = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    # Drop shingles unique to one document in this partition from the index and queries. The rest bound each overlap.
    set_ids = set_ids[frequencies[shingles] > 1]
    shingles = shingles[frequencies[shingles] > 1]
    shared_counts = np.bincount(set_ids, minlength=len(ids))
    queries = np.split(shingles, np.cumsum(shared_counts))
    index = InvertedIndex(
        shingles[is_indexed[set_ids]], set_ids[is_indexed[set_ids]], len(ids)
    )

    (numerator, denominator), links = min_similarity.as_integer_ratio(), []
    for query_idx in np.flatnonzero(is_query):
        query_size = int(sizes[query_idx])
        min_overlaps = -(-(sizes + query_size) * numerator // (numerator + denominator))
        comparable = is_indexed & (
            np.minimum(shared_counts, shared_counts[query_idx]) >= min_overlaps
        )
        # Skip pairs already compared in the opposite direction.
        comparable[:query_idx] &= ~(is_query[:query_idx] & is_indexed[query_idx])
        candidate_mask = bytearray(
            is_candidate := comparable & (components != components[query_idx])
        )
        if not is_candidate.any():
            continue
        for match_idx, overlap in index.search(
            queries[query_idx], int(min_overlaps[is_candidate].min()), candidate_mask
        ):
            union_size = query_size + int(sizes[match_idx]) - overlap
            if overlap * denominator < union_size * numerator:
                continue
            links.append(
                (*sorted((ids[query_idx], ids[match_idx])), overlap / union_size)
            )
            if skip_connected:
                components[components == components[match_idx]] = components[query_idx]
                candidate_mask[:] = (
                    comparable & (components != components[query_idx])
                ).tobytes()
    fields = [("a", pa.int64()), ("b", pa.int64()), ("similarity", pa.float64())]
    return pa.Table.from_struct_array(pa.array(links, pa.struct(fields)))
