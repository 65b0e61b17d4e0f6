"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

The join has no false negatives or false positives, and never materializes all pairs in a cluster:

1. A document is a *candidate* only if it shares at least as many ``PartEnum`` signatures with other
   documents as one match would require. Most are pruned here, and their shingles are never stored.
2. Candidates with identical shingle sets are deduplicated to one representative.
3. Prefix filtering drops each set's most frequent signatures, one fewer than its guaranteed overlap
   with any match. The rest assign it to *cells*, keyed by the smallest set id with that signature.
4. Each cell is split into overlapping blocks of bounded size. A task computes exact intersections
   within a block and emits one edge per set, to the smallest set id in its local component.
5. This is enough to connect a large cluster of near-duplicates. Sets outside a cell's largest
   component are then compared with the whole cell, block by block.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, octet_length

from tallyard.functions.names import named_sql_exprs
from tallyard.llm.components import EDGE_SCHEMA, connected_components, stars
from tallyard.llm.corpus import (
    wrap_rows,
    slice_batches,
    map_texts,
    materialize_and_clean_up,
    hint_shuffle_join,
    select_texts,
    unwrap_and_deduplicate,
)
from tallyard.llm.part_enum import PartEnum
from tallyard.llm.ragged import Ragged, lengths_to_offsets, is_run_start
from tallyard.llm.shared_keys import Postings, link_to_earlier_documents
from tallyard.llm.words import BYTES_PER_WORD, Words, window_hashes
from tallyard.operators.joins import lookup_join
from tallyard.runtime.staging import stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SETS = 256

# Every this many shingles count as one extra set, so blocks of long documents hold fewer sets.
_SHINGLES_PER_SET = 2048
_MATRIX_CELLS = 1 << 22


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    sets_per_block: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id).

    Text is split on ASCII whitespace and ASCII letters are lowercased. Each document is represented
    by the 64-bit hashes of its distinct shingles of ``shingle_words`` words; a shorter document
    forms a single shingle. Two documents are connected if their similarity is at least
    ``threshold``. The comparison uses integer arithmetic, so pairs exactly at the threshold match.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated.
    Duplicate rows each get the same result. Rows with a null id and all other columns are dropped,
    and an empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    scheme = PartEnum(Fraction(threshold).limit_denominator(10**6))
    texts = select_texts(docs)

    def compute_components() -> DataFrame:
        candidates = stage(_find_candidate_documents(texts, shingle_words, scheme))
        shingled = stage(
            _shingle_documents(
                texts.join(hint_shuffle_join(candidates), "doc_id", "left"),
                shingle_words,
            )
        )
        sets = stage(
            shingled.where("digest IS NOT NULL")
            .groupBy("digest", "n_shingles")
            .agg(*named_sql_exprs(set_id="min(doc_id)", shingles="first(shingles)"))
        )
        roots = _find_set_components(sets, scheme, sets_per_block).toDF(
            "set_id", "root"
        )
        root_by_digest = sets.join(
            hint_shuffle_join(roots), "set_id", "left"
        ).selectExpr("digest", "coalesce(root, set_id) AS root")
        singletons = shingled.where("digest IS NULL").selectExpr(
            "doc_id", "n_shingles", "doc_id AS root"
        )
        candidate_digests = shingled.where("digest IS NOT NULL").select(
            "doc_id", "n_shingles", "digest"
        )
        candidate_roots = lookup_join(candidate_digests, root_by_digest, "digest")
        return singletons.union(
            candidate_roots.select(singletons.columns)
        ).withColumnRenamed("root", "component_id")

    return materialize_and_clean_up(docs.sparkSession, compute_components)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one full row per ``jaccard_components`` component, choosing the smallest id."""
    representatives = jaccard_components(docs, shingle_words, threshold).where(
        "doc_id = component_id"
    )
    rows = wrap_rows(docs).join(
        hint_shuffle_join(representatives.select("doc_id")), "doc_id", "left_semi"
    )
    return unwrap_and_deduplicate(rows, "doc_id")


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    word_hashes = Words.of(pc.ascii_lower(texts)).hashes()
    padding = np.where(
        word_hashes.lengths > 0, np.maximum(shingle_words - word_hashes.lengths, 0), 0
    )
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], padding), 0
    )
    shingles = window_hashes(
        Ragged(padded, lengths_to_offsets(word_hashes.lengths + padding)), shingle_words
    )
    for row in range(len(texts)):
        shingles.row(row).sort()
    return shingles.where(is_run_start(shingles.values, shingles.row_numbers()))


def _find_candidate_documents(
    texts: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    def build_postings(batch: pa.RecordBatch) -> Postings:
        signatures = scheme.signatures(shingle_sets(batch["text"], shingle_words))
        doc_ids = batch["doc_id"].to_numpy()[signatures.sets]
        counts = signatures.keys.lengths
        return Postings(
            signatures.keys.values,
            np.repeat(doc_ids, counts),
            np.repeat(signatures.certain, counts),
        )

    signatures_per_byte = scheme.signatures_per_element() / BYTES_PER_WORD
    estimated_postings = (
        texts.agg(F.sum(octet_length("text") * signatures_per_byte + 4)).first()[0] or 0
    )
    endpoints = link_to_earlier_documents(
        texts, build_postings, estimated_postings
    ).selectExpr(
        "stack(2, doc_id, part, earlier_id, earlier_part) AS (doc_id, certain)"
    )
    overlap_counts = endpoints.groupBy("doc_id", "certain").agg(
        count("*").alias("shared")
    )
    return (
        overlap_counts.where("shared >= certain")
        .selectExpr("doc_id", "true AS is_open")
        .distinct()
    )


def _shingle_documents(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute ``n_shingles``, plus ``shingles`` and ``digest`` for candidates (``is_open``)."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], shingle_words)
        candidate_shingles = pc.if_else(batch["is_open"], sets.binary(), None)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.lengths,
            "shingles": candidate_shingles,
        }

    sets = map_texts(
        texts, shingle_batch, "doc_id long, n_shingles long, shingles binary"
    )
    return sets.withColumn("digest", expr("unhex(sha2(shingles, 256))"))


def _find_set_components(
    sets: DataFrame, scheme: PartEnum, sets_per_block: int
) -> DataFrame:
    def find_edges(assignments: DataFrame) -> DataFrame:
        def find_block_edges(block: pa.Table) -> pa.Table:
            return _find_spanning_edges(block, scheme.threshold)

        with_shingles = hint_shuffle_join(assignments).join(
            sets.select("set_id", "shingles"), "set_id"
        )
        return with_shingles.groupBy("cell", "block", "turn").applyInArrow(
            find_block_edges, EDGE_SCHEMA
        )

    def block_count_sql(weight_expr: str, count_expr: str) -> str:
        return f"least(ceil({weight_expr} / {sets_per_block * _SHINGLES_PER_SET}), {count_expr})"

    def block_id_sql(n_blocks_expr: str, seed: int) -> str:
        return f"pmod(xxhash64(set_id, {seed}), {n_blocks_expr})"

    def assign_blocks(
        members: DataFrame, block_expr: str, probe_block_expr: str, is_probe: bool
    ) -> DataFrame:
        return members.select(
            "cell",
            "set_id",
            *named_sql_exprs(
                block=block_expr, turn=probe_block_expr, asks=str(is_probe)
            ),
        )

    cells = stage(_cells(sets, scheme)).withColumn(
        "load", col("n_shingles") + _SHINGLES_PER_SET
    )
    cell_sizes = stage(
        cells.groupBy("cell")
        .agg(
            *named_sql_exprs(
                blocks=block_count_sql("sum(load)", "count(*)"), members="count(*)"
            )
        )
        .where("members > 1")
    )
    members = lookup_join(cells, cell_sizes, "cell", "inner", key_rows="members").drop(
        "members"
    )
    # Hash each set to two blocks so that the overlap merges a dense cluster into one component.
    two_blocks_expr = f"explode(array_distinct(array({block_id_sql('blocks', 1)}, {block_id_sql('blocks', 2)})))"
    roots = connected_components(
        find_edges(assign_blocks(members, two_blocks_expr, "0L", is_probe=True))
    )
    if cell_sizes.where("blocks > 1").isEmpty():
        return roots

    member_roots = members.where("blocks > 1").join(
        hint_shuffle_join(roots.toDF("set_id", "root")), "set_id", "left"
    )
    member_roots = stage(member_roots.withColumn("root", coalesce("root", "set_id")))
    component_sizes = member_roots.groupBy("cell", "root").agg(
        *named_sql_exprs(load="sum(load)", members="count(*)")
    )
    n_probe_blocks_expr = block_count_sql("(sum(load) - max(load))", "sum(members)")
    unresolved_cells = stage(
        component_sizes.groupBy("cell")
        .agg(
            *named_sql_exprs(
                largest="max(struct(load, root)).root",
                turns=n_probe_blocks_expr,
                total="sum(members)",
            )
        )
        .where("turns > 0")
    )
    if unresolved_cells.isEmpty():
        return roots
    unresolved_members = lookup_join(
        member_roots, unresolved_cells, "cell", "inner", key_rows="total"
    )
    outside_largest = unresolved_members.where("root != largest")
    probes = assign_blocks(
        outside_largest,
        "explode(sequence(0, blocks - 1))",
        block_id_sql("turns", 3),
        is_probe=True,
    )
    targets = assign_blocks(
        unresolved_members,
        block_id_sql("blocks", 1),
        "explode(sequence(0, turns - 1))",
        is_probe=False,
    )
    return connected_components(roots.union(find_edges(probes.union(targets))))


def _cells(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``cell``, ``set_id`` and ``n_shingles``. Any two similar sets share a cell."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            shingles = Ragged.of(batch["shingles"], np.uint64)
            batch_signatures = scheme.signatures(shingles)
            row_columns = {
                "set_id": batch["set_id"].to_numpy()[batch_signatures.sets],
                "n_shingles": shingles.lengths[batch_signatures.sets],
                "band": batch_signatures.bands,
                "certain": batch_signatures.certain,
            }
            exploded_columns = {
                name: np.repeat(values, batch_signatures.keys.lengths)
                for name, values in row_columns.items()
            }
            yield pa.record_batch(
                {
                    "signature": batch_signatures.keys.values.view(np.int64),
                    **exploded_columns,
                }
            )

    schema = "signature long, set_id long, n_shingles long, band long, certain long"
    signatures = sets.select("set_id", "shingles").mapInArrow(
        compute_signatures, schema
    )
    signature_counts = signatures.groupBy("signature").agg(
        *named_sql_exprs(holders="count(*)", cell="min(set_id)")
    )
    shared_signatures = lookup_join(
        signatures,
        stage(signature_counts.where("holders > 1")),
        "signature",
        "inner",
        key_rows="holders",
    )
    most_frequent_first = (
        "sort_array(collect_list(struct(holders, signature, cell)), false)"
    )
    signatures_by_set = shared_signatures.groupBy(
        "set_id", "n_shingles", "band", "certain"
    ).agg(*named_sql_exprs(held=most_frequent_first))
    prefix_cells_expr = "array_distinct(slice(held.cell, int(certain), size(held)))"
    return signatures_by_set.selectExpr(
        f"explode({prefix_cells_expr}) AS cell", "set_id", "n_shingles"
    ).distinct()


def _find_spanning_edges(block: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare probes (``asks``) with all sets, and link each set to its component's smallest id."""
    block = block.sort_by("set_id")
    ids = block["set_id"].to_numpy()
    sets = Ragged.of(block["shingles"], np.uint64)
    probe_idx = np.flatnonzero(block["asks"].to_numpy())
    intersection_sizes = _intersection_sizes(sets, probe_idx)
    union_sizes = sets.lengths[probe_idx, None] + sets.lengths - intersection_sizes
    left, right = np.nonzero(
        threshold.denominator * intersection_sizes >= threshold.numerator * union_sizes
    )
    return stars(ids, probe_idx[left], right)


def _intersection_sizes(sets: Ragged, probe_idx: np.ndarray) -> np.ndarray:
    """Compute each probe set's overlap with every other set by multiplying incidence matrices."""
    order = np.argsort(sets.values, kind="stable")
    is_first = is_run_start(sets.values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_idx = sets.row_numbers()[order[is_shared]]
    element_idx = np.cumsum(is_first[is_shared]) - 1
    n_sets = len(sets.lengths)
    n_elements = int(element_idx.max(initial=-1)) + 1
    sizes = np.zeros((len(probe_idx), n_sets), np.int64)
    step = max(_MATRIX_CELLS // n_sets, 1)
    for start in range(0, n_elements, step):
        entries = slice(*np.searchsorted(element_idx, [start, start + step]))
        incidence = np.zeros((n_sets, min(step, n_elements - start)), np.float32)
        incidence[set_idx[entries], element_idx[entries] - start] = 1
        sizes += (incidence[probe_idx] @ incidence.T).astype(np.int64)
    return sizes
