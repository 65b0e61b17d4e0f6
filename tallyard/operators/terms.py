"""Term statistics for a corpus.

Most operators take the sparse, long-format document-term matrix produced by ``term_counts``: one
row per document and distinct term, with the count in ``uses``. All rows for a document may be
shuffled to one task, since they come from a single text. All rows for a term never are.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, when

from tallyard.functions.names import column, columns, named_sql_exprs, quote
from tallyard.operators.aggregates import aggregate_columns, count_by
from tallyard.operators.filters import drop_nulls
from tallyard.operators.joins import lookup_join
from tallyard.operators.ranking import desc_key
from tallyard.operators.windows import with_row_number, with_group_stats
from tallyard.runtime.sizing import compute_task_count
from tallyard.runtime.staging import stage

# Approximate upper bound on the number of matrix entries sorted by one task.
_CELLS_PER_TASK = 1 << 21

_ASSOCIATION_SUMS = {
    "_x": "sum(uses)",
    "_xx": "sum(uses * uses)",
    "_xy": "sum(uses * _target_uses)",
    "_opened": "count_if(_opens_document)",
    "shared_documents": "count_if(_target_uses > 0)",
}


def term_counts(
    terms: DataFrame, doc_col: str, term_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each term per document as ``uses``. ``by`` lists document-level columns to keep."""
    return count_by(terms, [doc_col, *by, term_col], "uses")


def explode_term_counts(counts: DataFrame) -> DataFrame:
    """Explode counts into one row per term occurrence, the inverse of ``term_counts``."""
    return counts.withColumn("uses", expr("explode(array_repeat(1, int(uses)))")).drop(
        "uses"
    )


def repartition_by_document(counts: DataFrame, doc_col: str) -> DataFrame:
    """Split materialized counts into bounded partitions so per-document steps need no shuffle."""
    return counts.repartition(_estimate_num_partitions(counts), column(doc_col))


def _estimate_num_partitions(counts: DataFrame) -> int:
    return compute_task_count(counts.sparkSession, counts.count(), _CELLS_PER_TASK)


def aggregate_term_totals(
    counts: DataFrame, term_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each term's total ``uses`` and document frequency (``documents``) per group."""
    agg_exprs = named_sql_exprs(uses="sum(uses)", documents="count(*)")
    return counts.groupBy(*columns([*by, term_col])).agg(*agg_exprs)


def filter_frequent_terms(
    totals: DataFrame, term_col: str, min_uses: Column | int, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up ``aggregate_term_totals`` output by group, keeping terms that reach ``min_uses``."""
    agg_exprs = named_sql_exprs(uses="sum(uses)", documents="sum(documents)")
    return (
        totals.groupBy(*columns([*by, term_col]))
        .agg(*agg_exprs)
        .where(column("uses") >= min_uses)
    )


def get_word_cloud_terms(terms: DataFrame, term_col: str, min_uses: int) -> DataFrame:
    """Return terms that reach ``min_uses``, with ``weight`` scaled to 1 for the most frequent."""
    frequent_terms = stage(
        count_by(terms, [term_col], "uses").where(f"uses >= {min_uses}")
    )
    with_max = with_group_stats(frequent_terms, _most="max(uses)")
    return with_max.selectExpr(quote(term_col), "uses", "uses / _most AS weight")


def tf_idf(counts: DataFrame, doc_col: str, term_col: str) -> DataFrame:
    """Add ``tf``, the unsmoothed natural-log ``idf`` and their product."""
    doc_length = F.sum("uses").over(Window.partitionBy(column(doc_col)))
    term_freqs = stage(counts.withColumn("tf", column("uses") / doc_length))
    doc_freqs = stage(
        term_freqs.groupBy(column(term_col)).agg(
            *named_sql_exprs(_holders="count(*)", _tf="sum(tf)")
        )
    )
    # Term frequencies sum to 1 per document, so their grand total is the document count.
    (num_docs,) = doc_freqs.selectExpr("round(coalesce(sum(_tf), 0))").first()
    idf = doc_freqs.selectExpr(
        quote(term_col), "_holders", f"ln({num_docs}d / _holders) AS idf"
    )
    num_partitions = _estimate_num_partitions(term_freqs)
    with_idf = lookup_join(
        term_freqs, idf, term_col, key_rows="_holders", tasks=num_partitions
    )
    return with_idf.drop("_holders").selectExpr("*", "tf * idf AS tf_idf")


def build_vocabulary(counts: DataFrame, term_col: str) -> DataFrame:
    """Return each term's total ``uses`` and zero-based ``term_index``, by descending frequency."""
    totals = counts.groupBy(column(term_col)).agg(*named_sql_exprs(uses="sum(uses)"))
    ranked = with_row_number(totals, [desc_key("uses"), term_col], name="_number")
    return ranked.selectExpr("int(_number - 1) AS term_index", quote(term_col), "uses")


def build_document_term_matrix(
    counts: DataFrame, vocabulary: DataFrame, doc_col: str, term_col: str
) -> DataFrame:
    """Build one sparse row per document with ascending ``term_indexes`` and their ``term_counts``.

    ``counts`` is scanned more than once, so stage it first.
    """
    num_partitions = _estimate_num_partitions(counts)
    term_indexes = vocabulary.select(column(term_col), "term_index")
    indexed = lookup_join(counts, term_indexes, term_col, "inner", tasks=num_partitions)
    grouped_by_doc = indexed.repartition(num_partitions, column(doc_col)).groupBy(
        column(doc_col)
    )
    sparse_rows = grouped_by_doc.agg(
        *named_sql_exprs(
            _cells="sort_array(collect_list(struct(term_index, int(uses) AS uses)))"
        )
    )
    return sparse_rows.selectExpr(
        quote(doc_col),
        "_cells.term_index AS term_indexes",
        "_cells.uses AS term_counts",
    )


def leading_counts(num_terms: int) -> Column:
    """Return dense counts for the first ``num_terms`` of a ``build_document_term_matrix`` row."""
    count_exprs = [
        f"coalesce(get(term_counts, int(array_position(term_indexes, {index})) - 1), 0)"
        for index in range(num_terms)
    ]
    return expr(f"array({', '.join(count_exprs)})")


def compute_association_sums(
    counts: DataFrame, doc_col: str, term_col: str, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each term's nonzero counts into the sums ``compute_term_associations`` needs.

    The sums are additive across document groups, so they can be rolled up into overlapping groups.
    """
    doc_window = Window.partitionBy(column(doc_col))
    target_uses = when(column(term_col) == target, column("uses")).otherwise(0)
    with_target = counts.withColumns(
        {
            "_target_uses": F.sum(target_uses).over(doc_window),
            "_opens_document": column(term_col)
            == first(column(term_col)).over(doc_window),
        }
    )
    return with_target.groupBy(*columns([*by, term_col])).agg(
        *named_sql_exprs(**_ASSOCIATION_SUMS)
    )


def compute_term_associations(
    sums: DataFrame, term_col: str, target: str, min_r: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return terms whose counts have a Pearson ``r`` of at least ``min_r`` with ``target``'s.

    The correlation covers all documents in a group, including zero counts. ``shared_documents`` is
    the number of documents containing both terms.
    """

    def scaled_covariance_sql(xy_col: str, x_col: str, y_col: str) -> str:
        """Build SQL for n^2 * covariance, using decimals so a constant count gives exactly 0."""
        n, xy, x, y = (
            f"CAST({name} AS DECIMAL(18))" for name in ("_n", xy_col, x_col, y_col)
        )
        return f"double({n} * {xy} - {x} * {y})"

    is_target = column(term_col) == target
    with_target_stats = with_group_stats(
        stage(aggregate_columns(sums, list(_ASSOCIATION_SUMS), "sum", [*by, term_col])),
        by,
        _n="sum(_opened)",
        _y=F.sum(when(is_target, column("_x"))),
        _yy=F.sum(when(is_target, column("_xx"))),
    )
    denominator_sql = f"sqrt({scaled_covariance_sql('_xx', '_x', '_x')} * {scaled_covariance_sql('_yy', '_y', '_y')})"
    r = named_sql_exprs(
        r=f"try_divide({scaled_covariance_sql('_xy', '_x', '_y')}, {denominator_sql})"
    )
    correlations = with_target_stats.where(~is_target).select(
        *columns([*by, term_col]), *r, "shared_documents"
    )
    return correlations.where(column("r") >= min_r)


def approx_frequent_terms(
    terms: DataFrame, term_col: str, min_support: float, error: float
) -> DataFrame:
    """Find all terms with relative frequency >= ``min_support`` without shuffling rare terms.

    Each task builds a mergeable Misra-Gries summary (Agarwal et al. 2012). ``uses`` undercounts by
    at most ``error`` times the exact ``total_uses``, and terms within this margin of the threshold
    may also be returned.
    """
    if not 0 < error < min_support:
        raise ValueError("The error must be positive and below the share asked for.")
    max_counters = int(1 / error) + 1

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts, partition_total = [], 0
        for batch in batches:
            values = batch.column(0).drop_null()
            partition_total += len(values)
            partial_counts.append(pa.Table.from_struct_array(pc.value_counts(values)))
            if sum(map(len, partial_counts)) > 8 * max_counters:
                partial_counts = [_merge_and_prune_counts(partial_counts, max_counters)]
        if partial_counts:
            summary = _merge_and_prune_counts(partial_counts, max_counters)
            yield from summary.to_batches()
            yield pa.record_batch([[None], [partition_total]], schema=summary.schema)

    summaries = terms.select(column(term_col)).mapInArrow(
        summarize_partition, "values string, counts long"
    )
    merged = (
        summaries.toDF(term_col, "uses")
        .groupBy(column(term_col))
        .agg(*named_sql_exprs(uses="sum(uses)"))
    )
    # The sentinel row with a null term holds the total occurrence count across all partitions.
    total_uses = F.sum(when(column(term_col).isNull(), column("uses")))
    with_total = with_group_stats(stage(merged), total_uses=total_uses)
    return drop_nulls(with_total, term_col).where(
        f"uses >= total_uses * double({min_support - error})"
    )


def _merge_and_prune_counts(
    partial_counts: list[pa.Table], max_counters: int
) -> pa.Table:
    """Merge counts, then decrement all of them until at most ``max_counters`` remain positive."""
    grouped = pa.concat_tables(partial_counts).group_by("values", use_threads=False)
    merged = grouped.aggregate([("counts", "sum")])
    counts = merged["counts_sum"].to_numpy()
    if len(counts) > max_counters:
        counts = (
            counts - counts[counts.argpartition(-max_counters - 1)[-max_counters - 1]]
        )
    return pa.table({"values": merged["values"], "counts": counts}).filter(counts > 0)
