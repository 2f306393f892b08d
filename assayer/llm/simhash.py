"""Fingerprint, group and deduplicate near-duplicate documents with SimHash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, expr, struct
from xxhash import xxh64_intdigest

from assayer.llm.components import connected_components
from assayer.llm.pigeonring import spanning_links
from assayer.llm.texts import (
    Words,
    ascii_folding,
    folded_bytes,
    map_chunks,
    concat_ranges,
    segment_sums,
    sanitize_text,
)
from assayer.operators.ordering import top_n_per_group
from assayer.operators.skew import broadcast_if_small, skew_safe_join
from assayer.session import configure_session
from assayer.sources.scratch import materialize

_FOLDING = ascii_folding(b" \t\n\v\f\r")
_SEED = 42


def fingerprint(text: Column | str, shingle: int = 4) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle`` words is a single
    shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = Words(*folded_bytes(texts, _FOLDING))
        content, bounds = words.joined()
        width = np.minimum(words.counts, shingle)
        counts = np.where(width > 0, words.counts - width + 1, 0)
        starts = concat_ranges(words.first[:-1], counts)
        ranges = zip(
            bounds[starts].tolist(),
            (bounds[starts + np.repeat(width, counts)] - 1).tolist(),
            strict=True,
        )
        hashes = np.array(
            [xxh64_intdigest(content[start:end], _SEED) for start, end in ranges],
            np.uint64,
        )
        offsets = np.concatenate([[0], np.cumsum(counts)])
        bits = np.zeros(len(texts), np.uint64)
        for bit in range(64):
            bits[2 * segment_sums(hashes >> bit & 1, offsets, np.uint64) > counts] |= (
                1 << bit
            )
        return pa.array(bits.view(np.int64))

    return map_chunks(compute_fingerprints, sanitize_text(text), "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = 4,
    distance: int = 4,
) -> DataFrame:
    """Return the key, ``fingerprint`` and ``component_id`` of every row, including duplicate rows.

    Fingerprints are linked if their Hamming distance is at most ``distance``. The component id is the smallest key in
    the connected component, or null if all its keys are null. Exact duplicates share a fingerprint, so they are
    searched only once.
    """
    groups = _assign_groups(docs, key, text, shingle, distance)
    return groups.select("key", "node", "first").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = 4,
    distance: int = 4,
) -> DataFrame:
    """Keep the row with the smallest key in each group, preserving all columns. Null keys sort last.

    Texts are shuffled only if there are too many dropped keys to broadcast. Rows with a null or duplicate key cannot
    be identified by key, so they are fingerprinted again, and ties within a group are broken by ascending text.
    """
    is_canonical = col("key").eqNullSafe(col("first"))
    groups = materialize(
        _assign_groups(docs, key, text, shingle, distance).withColumn(
            "leads", is_canonical
        )
    )
    is_ambiguous = col("key").isNull() | (count("*") > 1)
    key_flags = groups.groupBy("key").agg(
        is_ambiguous.alias("ambiguous"), bool_and("leads").alias("leads")
    )
    excluded_keys = materialize(key_flags.filter("ambiguous OR NOT leads"))
    rows = docs.select(col(key).alias("key"), struct("*").alias("row"))
    deduped = rows.filter("key IS NOT NULL").join(
        broadcast_if_small(excluded_keys.select("key")), "key", "left_anti"
    )
    ambiguous_keys = excluded_keys.filter("ambiguous").select(
        col("key").alias("unclear")
    )
    if ambiguous_keys.isEmpty():
        return deduped.select("row.*")
    ambiguous_rows = rows.join(
        ambiguous_keys, expr("key <=> unclear"), "left_semi"
    ).withColumn("text", col("row")[text])
    canonical = groups.filter("leads").select("node", "root", "first").distinct()
    tied = skew_safe_join(
        ambiguous_rows.withColumn("node", fingerprint("text", shingle)),
        canonical,
        "node",
    ).filter(is_canonical)
    return deduped.select("row.*").union(
        top_n_per_group(tied, ["root"], ["text"]).select("row.*")
    )


def _assign_groups(
    docs: DataFrame, key: str, text: str, shingle: int, distance: int
) -> DataFrame:
    """Return each row's ``key``, its fingerprint as ``node``, and its group's smallest fingerprint and key."""
    configure_session(docs.sparkSession)
    fingerprints = materialize(
        docs.select(col(key).alias("key"), fingerprint(text, shingle).alias("node"))
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("key").alias("key")))
    roots = connected_components(spanning_links(nodes.select("node"), distance))
    components = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    labelled = skew_safe_join(
        components.drop("key"),
        components.groupBy("root").agg(F.min("key").alias("first")),
        "root",
    )
    return fingerprints.join(labelled, "node")
