"""Latent Dirichlet allocation by variational EM (Blei, Ng and Jordan 2003).

The model is a DataFrame with one row of expected counts per term and is never collected to the
driver. In each iteration, every block of documents receives the model rows for its terms, infers
its documents' topic distributions, and returns new counts, which are aggregated by term.

Randomly initialized EM would need dozens of iterations just to separate the topics. Instead, a
single scan builds a fixed-size co-occurrence sketch over all documents and terms, and a seeded
factorization of that sketch initializes the model. The result is independent of partitioning.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tallyard.functions.names import named_sql_exprs, quote
from tallyard.operators.arrays import sum_over_batches
from tallyard.operators.ranking import desc_key, top_k, top_k_with_ties
from tallyard.runtime.staging import stage

_log = logging.getLogger(__name__)

MAX_ITERATIONS = 100
# EM stops once an iteration improves the expected log-likelihood per word by less than this.
TOLERANCE = 0.003
TOPIC_PRIOR = 0.1
TERM_PRIOR = 1 / 16

# Approximate (min, max) words per block. Blocks shrink below the max if cores would be idle.
_BLOCK_WORDS = (1 << 16, 1 << 22)
# Number of term classes in the sketch. A term's class is its index modulo this value.
_CLASSES = 512
_NUM_STARTS = 4
_FACTORIZATION_STEPS = 120
_DOCUMENTS_PER_BATCH = 2048
_E_STEP_ITERATIONS = 8
_CELLS_PER_BATCH = 1 << 13
_PADDING_WIDTHS = (12 * 1.25 ** np.arange(90)).astype(int)
# Multiples of this step sum exactly in floating point, so the sums are order-independent.
_QUANTIZATION_STEP = 2.0**-16
_PACKED_SCHEMA = "_block int, documents binary, new_terms array<int>"


@dataclass(frozen=True)
class _Documents:
    """Sparse rows: document i has ``lengths[i]`` terms and counts at offset ``starts[i]``.

    The terms and counts are views into an Arrow batch, which is never copied in full.
    """

    starts: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "_Documents":
        terms, counts = (
            rows[name].flatten() for name in ("term_indexes", "term_counts")
        )
        lengths = rows["term_indexes"].value_lengths().to_numpy()
        return cls(
            np.cumsum(lengths) - lengths, lengths, terms.to_numpy(), counts.to_numpy()
        )

    def padded(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (document indexes, terms, counts), batched by length and padded with 0 counts."""
        widths = _PADDING_WIDTHS[np.searchsorted(_PADDING_WIDTHS, self.lengths)]
        for width in np.unique(widths):
            bucket = np.flatnonzero(widths == width)
            positions = np.arange(width)
            batch_size = max(_CELLS_PER_BATCH // width, 1)
            for doc_indexes in np.split(
                bucket, range(batch_size, len(bucket), batch_size)
            ):
                mask = positions < self.lengths[doc_indexes, None]
                offsets = self.starts[doc_indexes, None] + positions * mask
                yield doc_indexes, self.terms[offsets], self.counts[offsets] * mask


class TopicModel:
    """LDA model fitted to ``terms.build_document_term_matrix`` and ``terms.build_vocabulary`` output.

    Both inputs are scanned repeatedly, so stage them first. If the fit does not converge within
    ``max_scans`` iterations, ``converged`` is False and a warning is logged.
    """

    def __init__(
        self,
        matrix: DataFrame,
        vocabulary: DataFrame,
        doc_col: str,
        topics: int,
        seed: int,
        max_scans: int = MAX_ITERATIONS,
    ):
        self._vocabulary, self._doc = vocabulary, doc_col
        self._doc_type = matrix.schema[doc_col].dataType.simpleString()
        self._topics = [f"topic_{topic}" for topic in range(topics)]
        self._terms, num_words = vocabulary.selectExpr(
            "count(*)", "coalesce(sum(uses), 0)"
        ).first()
        num_cores = matrix.sparkSession.sparkContext.defaultParallelism
        self._blocks = math.ceil(
            max(
                min(num_cores, num_words / _BLOCK_WORDS[0]),
                num_words / _BLOCK_WORDS[1],
                1,
            )
        )
        block_expr = f"int(pmod(xxhash64({quote(doc_col)}), {self._blocks})) AS _block"
        documents = matrix.selectExpr(
            block_expr, quote(doc_col), "term_indexes", "term_counts"
        )
        packed = stage(
            self._by_block(documents).applyInArrow(_pack_batches, _PACKED_SCHEMA)
        )
        self._documents = packed.select("_block", "documents")
        self._needs = stage(
            packed.selectExpr("_block", "explode(new_terms) AS term_index")
        )

        self._counts, self._totals = _initialize_model(
            matrix, vocabulary, self._topics, seed
        )
        self.converged = any(
            self._iterate() <= TOLERANCE * num_words for _ in range(max_scans)
        )
        if not self.converged:
            _log.warning(
                "The topic model was still improving after %d iterations", max_scans
            )

    def betas(self, term_col: str) -> DataFrame:
        """Return the probability ``beta`` of each ``term`` in each ``topic`` (1-based)."""
        beta_exprs = ", ".join(
            f"({name} + {TERM_PRIOR}d) / {normalizer!r}d"
            for name, normalizer in zip(self._topics, self._masses().tolist())
        )
        term_lookup = self._vocabulary.selectExpr(
            "term_index", f"{quote(term_col)} AS term"
        )
        exploded = self._counts.join(
            term_lookup.hint("shuffle_hash"), "term_index"
        ).selectExpr("term", f"posexplode(array({beta_exprs})) AS (place, beta)")
        return exploded.selectExpr("place + 1 AS topic", "term", "beta")

    def mixes(self) -> DataFrame:
        """Return each document's ``topic_shares``, in topic order, and its ``main_topic``."""
        doc_col = self._doc

        def infer_topic_shares(
            rows: pa.Table, term_indexes: np.ndarray, betas: np.ndarray
        ) -> pa.Table:
            shares = np.empty((len(rows), betas.shape[1]))
            for doc_indexes, _, topic_counts in _run_e_step(rows, term_indexes, betas):
                gamma = topic_counts.sum(axis=1) + TOPIC_PRIOR
                shares[doc_indexes] = gamma / gamma.sum(axis=1, keepdims=True)
            return pa.table({doc_col: rows[doc_col], "topic_shares": list(shares)})

        doc_topics = self._per_block(
            infer_topic_shares,
            f"{quote(doc_col)} {self._doc_type}, topic_shares array<double>",
        )
        main_topic_expr = (
            "int(array_position(topic_shares, array_max(topic_shares))) AS main_topic"
        )
        return doc_topics.selectExpr("*", main_topic_expr)

    def _masses(self) -> np.ndarray:
        return self._totals + TERM_PRIOR * self._terms

    def _by_block(self, rows: DataFrame) -> GroupedData:
        """Group by block, with one partition per block so that no task sorts more than one."""
        return rows.repartitionById(self._blocks, "_block").groupBy("_block")

    def _per_block(
        self, func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's documents, sorted term indexes and term probabilities."""
        topic_cols = self._topics
        normalizers = self._masses()

        def process_block(packed: pa.Table, counts: pa.Table) -> pa.Table:
            term_indexes = counts["term_index"].to_numpy()
            sort_order = np.argsort(term_indexes)
            betas = np.empty((len(term_indexes), len(topic_cols)))
            for topic, name in enumerate(topic_cols):
                betas[:, topic] = (
                    counts[name].to_numpy()[sort_order] + TERM_PRIOR
                ) / normalizers[topic]
            return func(_unpack_batches(packed), term_indexes[sort_order], betas)

        # Join skew is bounded: even the most frequent term has only one row per block.
        block_counts = self._needs.join(self._counts.hint("shuffle_hash"), "term_index")
        grouped_docs = self._by_block(self._documents)
        grouped_counts = self._by_block(block_counts)
        return grouped_docs.cogroup(grouped_counts).applyInArrow(process_block, schema)

    def _iterate(self) -> float:
        """Update the model by one EM iteration and return the gain in expected log-likelihood."""
        topic_cols = self._topics

        def compute_expected_counts(
            rows: pa.Table, term_indexes: np.ndarray, betas: np.ndarray
        ) -> pa.Table:
            expected = np.zeros(betas.shape)
            for _, terms, topic_counts in _run_e_step(rows, term_indexes, betas):
                flat_indexes = terms[:, :, None] * len(topic_cols) + np.arange(
                    len(topic_cols)
                )
                np.add.at(expected.ravel(), flat_indexes.ravel(), topic_counts.ravel())
            prev_loglik = np.multiply(
                expected, np.log(betas, out=betas), out=betas
            ).sum(axis=1)
            return pa.table(
                [term_indexes, prev_loglik, *expected.T],
                ["term_index", "before", *topic_cols],
            )

        sum_cols = ["before", *topic_cols]
        schema = ", ".join(["term_index int", *(f"{name} double" for name in sum_cols)])
        by_term = self._per_block(compute_expected_counts, schema).groupBy("term_index")
        model = stage(
            by_term.agg(*named_sql_exprs(**{name: f"sum({name})" for name in sum_cols}))
        )
        new_loglik_expr = " + ".join(
            f"{name} * ln({name} + {TERM_PRIOR}d)" for name in topic_cols
        )
        sum_exprs = [
            f"coalesce(sum({expr}), 0)"
            for expr in (f"{new_loglik_expr} - before", *topic_cols)
        ]
        gain, *totals = model.selectExpr(*sum_exprs).first()
        self._counts, self._totals = model.drop("before"), np.array(totals)
        return gain - self._totals @ np.log(self._masses()) if self._terms else 0.0


def fit_topics(
    matrix: DataFrame,
    vocabulary: DataFrame,
    doc_col: str,
    term_col: str,
    topics: int,
    seed: int,
) -> DataFrame:
    """Fit a ``TopicModel`` and return its topic-term probabilities (``betas``)."""
    return TopicModel(matrix, vocabulary, doc_col, topics, seed).betas(term_col)


def get_top_topic_terms(betas: DataFrame, n: int, keep_ties: bool = False) -> DataFrame:
    """Return the ``n`` most probable terms for each topic."""
    if keep_ties:
        top_terms = top_k_with_ties(betas, n, "beta", ["topic"])
    else:
        top_terms = top_k(betas, n, [desc_key("beta"), "term"], ["topic"])
    return top_terms.select("topic", "rank_no", "term", "beta")


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of a block to one binary value and list its previously unseen terms.

    Every iteration reads and shuffles the documents, which is much cheaper in serialized form.
    """
    seen = np.empty(0, np.int32)
    for batch in batches:
        new_terms = np.setdiff1d(
            batch["term_indexes"].flatten().unique().to_numpy(), seen
        )
        seen = np.concatenate([seen, new_terms])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        values = [batch["_block"][:1], [sink.getvalue().to_pybytes()], [new_terms]]
        yield pa.record_batch(values, ["_block", "documents", "new_terms"])


def _unpack_batches(packed: pa.Table) -> pa.Table:
    streams = (pa.ipc.open_stream(value.as_buffer()) for value in packed["documents"])
    return pa.concat_tables([stream.read_all() for stream in streams])


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to 3 digits by two recurrence steps and the asymptotic series."""
    shifted = x + 1.5
    return (shifted + 1 / (24 * shifted)) * np.exp(-1 / x - 1 / (x + 1))


def _iter_padded_batches(
    rows: pa.Table, term_indexes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield padded document batches, with terms mapped to their positions in ``term_indexes``."""
    offset = 0
    for batch in rows.to_batches():
        for doc_indexes, terms, counts in _Documents.of(batch).padded():
            yield offset + doc_indexes, np.searchsorted(term_indexes, terms), counts
        offset += len(batch)


def _run_e_step(
    rows: pa.Table, term_indexes: np.ndarray, betas: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run the E-step, yielding document indexes, terms and each term's expected count per topic."""
    for doc_indexes, terms, counts in _iter_padded_batches(rows, term_indexes):
        term_weights = betas[terms]
        topic_weights = np.ones((len(terms), betas.shape[1]))
        for _ in range(_E_STEP_ITERATIONS):
            scaled_counts = counts / (term_weights @ topic_weights[:, :, None])[:, :, 0]
            topic_weights = _exp_digamma(
                TOPIC_PRIOR
                + topic_weights * (scaled_counts[:, None, :] @ term_weights)[:, 0, :]
            )
        normalizers = (term_weights @ topic_weights[:, :, None])[:, :, 0]
        term_weights *= topic_weights[:, None, :]
        term_weights *= (counts / normalizers / _QUANTIZATION_STEP)[:, :, None]
        yield doc_indexes, terms, np.rint(
            term_weights, out=term_weights
        ) * _QUANTIZATION_STEP


def _initialize_model(
    matrix: DataFrame, vocabulary: DataFrame, names: list[str], seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Return initial term-topic counts, based on each term's sketch class, and per-topic totals."""
    documents = matrix.select("term_indexes", "term_counts")
    sketch = sum_over_batches(
        documents, _compute_class_cooccurrence, (_CLASSES + 1, _CLASSES)
    )
    class_counts = np.trim_zeros(sketch[-1], "b")
    shares = _fit_class_topic_shares(
        sketch[: len(class_counts), : len(class_counts)], len(names), seed
    )

    def allocate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                shares[batch["term_index"].to_numpy() % _CLASSES].T
                * batch["uses"].to_numpy()
            )
            yield pa.record_batch(
                [batch["term_index"], *counts], ["term_index", *names]
            )

    schema = ", ".join(["term_index int", *(f"{name} double" for name in names)])
    return (
        vocabulary.select("term_index", "uses").mapInArrow(allocate_counts, schema),
        class_counts @ shares,
    )


def _compute_class_cooccurrence(batch: pa.RecordBatch) -> np.ndarray:
    """Compute class co-occurrence normalized by document length, plus a last row of class counts."""
    sketch = np.zeros((_CLASSES + 1, _CLASSES))
    for offset in range(0, len(batch), _DOCUMENTS_PER_BATCH):
        term_lists, counts = (
            batch[offset : offset + _DOCUMENTS_PER_BATCH][i] for i in (0, 1)
        )
        doc_indexes = np.repeat(
            np.arange(len(term_lists)), term_lists.value_lengths().to_numpy()
        )
        flat_indexes = (
            doc_indexes * _CLASSES + term_lists.flatten().to_numpy() % _CLASSES
        )
        class_counts = np.bincount(
            flat_indexes, counts.flatten().to_numpy(), len(term_lists) * _CLASSES
        )
        class_counts = class_counts.reshape(-1, _CLASSES)
        weighted = (
            class_counts
            * np.ceil(1 / _QUANTIZATION_STEP / class_counts.sum(axis=1, keepdims=True))
            * _QUANTIZATION_STEP
        )
        sketch[:-1] += weighted.T @ class_counts - np.diag(weighted.sum(axis=0))
        sketch[-1] += class_counts.sum(axis=0)
    return sketch


def _fit_class_topic_shares(pairs: np.ndarray, topics: int, seed: int) -> np.ndarray:
    """Factorize co-occurrences into per-class topic shares, using the highest-likelihood restart."""
    pairs = (pairs / max(pairs.sum(), 1) + 1e-12).astype(np.float32)

    def factorize(restart: int) -> np.ndarray:
        noise = np.random.default_rng([seed, restart]).gamma(
            2.0, size=(len(pairs), topics)
        )
        factors = (pairs.sum(axis=1, keepdims=True) * noise).astype(np.float32)
        for _ in range(_FACTORIZATION_STEPS):
            weights = factors * (pairs / (factors @ factors.T.copy()) @ factors) + 1e-15
            factors = weights / np.sqrt(weights.sum(axis=0))
        return factors

    best_factors = max(
        map(factorize, range(_NUM_STARTS)),
        key=lambda f: (pairs * np.log(f @ f.T)).sum(dtype=float),
    )
    weights = (best_factors * best_factors.sum(axis=0)).astype(np.float64)
    # A class also contains unrelated terms, so smooth the shares to keep every topic possible.
    return 0.95 * weights / weights.sum(axis=1, keepdims=True) + 0.05 / topics
