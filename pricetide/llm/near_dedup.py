"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets collapse into one node, so exact duplicates add no further cost.
An LSH forest generates a few candidates per node, which are verified against the full sets. If a bucket
still spans multiple connected components, an exact filter finds the remaining edges between them. Similar
documents are thus grouped whenever they share a bucket of any size, without an all-pairs comparison.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, struct

from pricetide.llm.corpus import (
    KEY_COLUMNS,
    to_keyed_rows,
    restore_columns,
    with_computed_columns,
)
from pricetide.llm.lsh_forest import (
    LshForest,
    longest_prefix_neighbours,
    region_centres,
)
from pricetide.llm.set_similarity import (
    verify_similar_pairs,
    find_component_roots,
    parities,
    find_cross_component_candidates,
)
from pricetide.llm.shingles import shingle_sets, minhash_signatures
from pricetide.llm.steps import SaveFn, save_result, working_tables


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold_pct: int = 80,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold_pct`` percent.

    Returns each row's key, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component)
    and ``kept``, which flags the group's first document. Texts without words never match. Duplicate rows get
    the same result. Null ids sort last, so ``component_id`` is null only if every id in the group is null.
    """
    keyed_docs = to_keyed_rows(docs).select(*KEY_COLUMNS, "rest.doc_id", "text")

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        shingles = shingle_sets(batch["text"], width)
        return {
            "n_shingles": shingles.sizes,
            "content": [
                xxhash.xxh3_128_digest(shingles.row(row)) for row in range(len(batch))
            ],
            "signature": [
                signature.tobytes()
                for signature in minhash_signatures(shingles, forest.signature_length)
            ],
        }

    with working_tables(docs.sparkSession) as save:
        signatures = save(
            with_computed_columns(
                keyed_docs,
                compute_signatures,
                "n_shingles long, content binary, signature binary",
                [*KEY_COLUMNS, "doc_id"],
            )
        )
        first_doc = F.min(struct(*KEY_COLUMNS, "doc_id", "signature")).alias("first")
        distinct_docs = (
            signatures.filter("n_shingles > 0").groupBy("content").agg(first_doc)
        )
        nodes = save(
            distinct_docs.select(
                monotonically_increasing_id().alias("node"), "content", "first.*"
            )
        )
        leaves = save(forest.shared_regions(nodes, save))
        node_shingles = save(
            _build_shingle_sets(keyed_docs, nodes.join(leaves, "node", "semi"), width)
        )

        components = save(
            _with_root(
                nodes.drop("signature"),
                _find_connected_components(leaves, node_shingles, threshold_pct, save),
            )
        )
        canonical_docs = save(
            components.groupBy("root").agg(
                F.min(struct(*KEY_COLUMNS, "doc_id")).alias("leader")
            )
        )
        grouped = signatures.join(
            components.join(canonical_docs, "root").select("content", "leader"),
            "content",
            "left",
        )
        canonical_doc = coalesce("leader", struct(*KEY_COLUMNS, "doc_id"))
        is_canonical = (canonical_doc["id"] == col("id")) & (
            canonical_doc["digest"] == col("digest")
        )
        result_cols = canonical_doc["doc_id"].alias("component_id"), is_canonical.alias(
            "kept"
        )
        return save_result(
            grouped.select(*KEY_COLUMNS, "doc_id", "n_shingles", *result_cols)
        )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` flagged as ``kept`` in ``groups``, deduplicated by document key."""
    canonical_docs = to_keyed_rows(docs).join(
        groups.filter("kept"), KEY_COLUMNS, "semi"
    )
    return restore_columns(canonical_docs.dropDuplicates(KEY_COLUMNS), docs)


def _build_shingle_sets(
    keyed_docs: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    def compute_shingles(batch: pa.RecordBatch) -> dict:
        shingles = shingle_sets(batch["text"], width)
        members = pa.ListArray.from_arrays(shingles.bounds, shingles.symbols.view("i8"))
        return {
            "members": members,
            "parities": [parities(shingles.row(row)) for row in range(len(batch))],
        }

    texts = keyed_docs.join(
        nodes.select(*KEY_COLUMNS, "node"), KEY_COLUMNS
    ).dropDuplicates(KEY_COLUMNS)
    return with_computed_columns(
        texts.select("node", "text"),
        compute_shingles,
        "members array<long>, parities array<long>",
        ["node"],
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _find_connected_components(
    leaves: DataFrame, node_shingles: DataFrame, threshold_pct: int, save: SaveFn
) -> DataFrame:
    candidates = longest_prefix_neighbours(leaves).unionByName(
        region_centres(leaves, save)
    )
    roots = find_component_roots(
        save(verify_similar_pairs(candidates, node_shingles, threshold_pct))
    )

    # Skip buckets of size two, whose only pair has already been checked.
    large_bucket_leaves = leaves.filter("size > 2")
    has_multiple_roots = (F.min("root") < F.max("root")).alias("is_divided")
    unresolved_buckets = save(
        _with_root(large_bucket_leaves, roots)
        .groupBy("region")
        .agg(has_multiple_roots)
        .filter("is_divided")
    )
    if unresolved_buckets.isEmpty():
        return roots
    unresolved_nodes = save(
        _with_root(
            node_shingles.join(
                large_bucket_leaves.join(unresolved_buckets, "region"), "node", "semi"
            ),
            roots,
        )
    )
    cross_edges = save(
        verify_similar_pairs(
            find_cross_component_candidates(unresolved_nodes, threshold_pct, save),
            unresolved_nodes,
            threshold_pct,
        )
    )
    return (
        roots
        if cross_edges.isEmpty()
        else find_component_roots(roots.toDF("a", "b").unionByName(cross_edges))
    )
