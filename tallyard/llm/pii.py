"""PII detection and masking using only Spark built-in functions.

Strict rules detect email addresses, IP addresses, card numbers and phone numbers. These matches
seed Snowball-style bootstrapping (Agichtein and Gravano, 2000). The words around a mention form
lexical *patterns* such as ``call me _``, which link to the *instances* that fill their slot: seeds
and other identifier-like strings. Each iteration scores that graph:

- a pattern's confidence for a PII type is the fraction of its distinct instances of that type;
- an unlabelled instance's confidence is the noisy-OR of its reliable patterns' confidences.

Accepted instances count as labelled in the next iteration, and all their mentions become spans.
Offsets are zero-based and measured in code points, and a span's end is exclusive.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    inline,
    lit,
    regexp_replace,
    struct,
    xxhash64,
)

from tallyard.functions.names import named_sql_exprs, sql_string_literal
from tallyard.llm.corpus import (
    wrap_rows,
    materialize_and_clean_up,
    hint_shuffle_join,
    select_texts,
)
from tallyard.operators.joins import lookup_join
from tallyard.runtime.staging import stage

PII_TYPES = ("email", "ip", "card", "phone")

_CANDIDATE = "candidate"
_OBFUSCATED_AT = r"[\[(]at[\])]"
_OBFUSCATED_SEPARATOR = r" ?[\[(](?:at|dot)[\])] ?"
# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and prevent stack overflows on arbitrarily long runs.
_PII_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Alphanumeric runs joined by punctuation, obfuscated separators or digit group separators.
    _CANDIDATE: (
        rf"(?<![\p{{L}}0-9._%+/@-])(?=[A-Za-z._%+/-]*+(?:[0-9@]| ?{_OBFUSCATED_AT})|\([0-9]++\))"
        rf"[+(]?[A-Za-z0-9]++"
        rf"(?:(?:[._%+/@-]|{_OBFUSCATED_SEPARATOR}|(?<=[0-9])(?:\) ?| \(?)(?=[0-9]))[A-Za-z0-9]++)*+"
    ),
}
_LUHN_SUM = """aggregate(
    sequence(1, length(digits)), 0,
    (total, place) -> total + element_at(
        if(place % 2 = 1, sequence(0, 9), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)),
        int(substring(digits, -place, 1)) + 1))"""
_VALIDATION_EXPRS = {
    "email": "true",
    "ip": "forall(split(value, '[.]'), part -> try_cast(part AS int) <= 255)",
    "card": f"if(length(digits) BETWEEN 13 AND 19, {_LUHN_SUM} % 10 = 0, false)",
    "phone": "length(digits) BETWEEN 9 AND 15",
    _CANDIDATE: f"length(digits) >= 6 OR value RLIKE {sql_string_literal('@|' + _OBFUSCATED_AT)}",
}
_CONTEXT_CHARS = 48
# The join key includes the text hash so spans are never applied to another text with the same id.
_TEXT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrapping beyond the strict rules. Set ``iterations`` to 0 to disable it."""

    iterations: int = 3
    min_confidence: float = 0.8
    # Weight of an unlabelled instance as negative evidence; an instance of another type counts 1.
    unknown_weight: float = 0.1
    # Negative pseudocount added to every pattern, so that low support gives low confidence.
    prior_misses: float = 1.0


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans``, in ``PII_TYPES`` order and then by start.

    A span has ``kind``, ``start``, ``end``, ``confidence`` and ``learned``, which is true if
    bootstrapping added it. Strict-rule spans are never removed, and may overlap if their types
    differ; learned spans never overlap another span. Ties go to the alphabetically last type.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows each get
    their spans but add no evidence. Rows with a null id and all other columns are dropped. Empty
    input returns no rows.
    """
    ranked_span = expr(f"""struct(array_position(array{PII_TYPES}, kind) AS kind_no,
            struct(kind, start, end, confidence, learned) AS span)""")
    spans_by_text = (
        _detect_spans(docs, bootstrap)
        .groupBy(*_TEXT_KEY)
        .agg(array_sort(collect_list(ranked_span)).alias("ranked"))
    )
    texts = select_texts(docs).selectExpr("doc_id", "xxhash64(text) AS text_hash")
    return texts.join(hint_shuffle_join(spans_by_text), _TEXT_KEY, "left").selectExpr(
        "doc_id", "coalesce(ranked.span, array()) AS spans"
    )


def mask_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Nested spans add no placeholder. Texts without spans, including nulls, are unchanged. All
    columns and all rows with a non-null id are returned, including duplicates.
    """
    preceding_window = (
        Window.partitionBy(*_TEXT_KEY)
        .orderBy("start", desc("end"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_end = coalesce(F.max("end").over(preceding_window), lit(0))
    spans = (
        _detect_spans(docs, bootstrap)
        .withColumn("clear_from", prev_end)
        .where("end > clear_from")
    )
    replacement_expr = "struct(clear_from, start, '[' || upper(kind) || ']' AS mark)"
    replacements = spans.groupBy(*_TEXT_KEY).agg(
        *named_sql_exprs(
            cuts=f"array_sort(collect_list({replacement_expr}))", last_end="max(end)"
        )
    )
    # UTF-32 is fixed-width, so a segment can be sliced without scanning the preceding text. The
    # prepended byte-order mark stops the decoder from treating a segment's leading U+FEFF as one.
    mask_expr = """transform(array(encode(row.text, 'UTF-32')), wide -> array_join(transform(
        array_append(cuts, struct(last_end AS clear_from, length(row.text) AS start, '' AS mark)),
        cut -> decode(
            X'0000FEFF'
                || substring(wide, 4 * cut.clear_from + 1, 4 * (cut.start - cut.clear_from)),
            'UTF-32') || cut.mark), ''))[0]"""
    rows = wrap_rows(docs).selectExpr("doc_id", "xxhash64(text) AS text_hash", "row")
    masked_text = expr(f"if(cuts IS NULL, row.text, {mask_expr})")
    joined = rows.join(hint_shuffle_join(replacements), _TEXT_KEY, "left")
    return joined.select(col("row").withField("text", masked_text).alias("row")).select(
        "row.*"
    )


def _detect_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    def build_spans() -> DataFrame:
        mentions = stage(_extract_mentions(select_texts(docs)))
        span_cols = [*_TEXT_KEY, "start", "end"]
        seeds = mentions.where("is_seed").selectExpr(
            *span_cols, "kind", "1D AS confidence", "false AS learned"
        )
        candidates = mentions.where("NOT is_seed").select(*span_cols, "value")
        learned = lookup_join(
            candidates, _bootstrap_instances(mentions, config), "value", "inner"
        )
        return seeds.unionByName(learned.drop("value").withColumn("learned", lit(True)))

    return materialize_and_clean_up(docs.sparkSession, build_spans)


def _regex_matches(kind: str) -> Column:
    """Return the ``kind`` regex matches in ``text``, with preceding gap lengths and context."""
    regex_literal = sql_string_literal(_PII_REGEXES[kind])
    return expr(
        f"""flatten(transform(array(split(text, {regex_literal})), gaps -> transform(
            regexp_extract_all(text, {regex_literal}, 0),
            (value, number) -> struct(
                '{kind}' AS kind, number AS number, value AS value, length(gaps[number]) AS gap,
                right(gaps[number], {_CONTEXT_CHARS}) AS before,
                left(gaps[number + 1], {_CONTEXT_CHARS}) AS after))))"""
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return the seeds and the candidates that overlap no seed, with their offsets and patterns."""
    filtered = texts.where(col("text").rlike(r"[0-9@\[(]")).withColumn(
        "text_hash", xxhash64("text")
    )
    matches = filtered.select(
        *_TEXT_KEY, inline(concat(*map(_regex_matches, _PII_REGEXES)))
    )
    when_sql = " ".join(
        f"WHEN '{kind}' THEN {check}" for kind, check in _VALIDATION_EXPRS.items()
    )
    validated = matches.withColumns(
        {
            "digits": regexp_replace("value", "[^0-9]", ""),
            "before": expr(r"reverse(regexp_extract_all(lower(before), '\\p{L}+', 0))"),
            "after": expr(r"regexp_extract_all(lower(after), '\\p{L}+', 0)"),
        }
    ).withColumn("passes", expr(f"coalesce(CASE kind {when_sql} END, false)"))
    patterns_expr = """array_compact(array(
        get(before, 0) || ' _',
        get(before, 1) || ' ' || get(before, 0) || ' _',
        get(before, 0) || ' _ ' || get(after, 0),
        '_ ' || get(after, 0) || ' ' || get(after, 1)))"""
    # Keep only the lengths of invalid matches, since the offsets of later matches depend on them.
    projected = validated.selectExpr(
        *_TEXT_KEY,
        "kind",
        "number",
        "gap",
        "length(value) AS width",
        f"kind != '{_CANDIDATE}' AS is_seed",
        "if(passes, value, NULL) AS value",
        f"if(passes, {patterns_expr}, NULL) AS patterns",
    ).distinct()

    text_window = Window.partitionBy(*_TEXT_KEY)
    running_window = Window.partitionBy(*_TEXT_KEY, "kind").orderBy("number")
    spans = (
        projected.repartition(*_TEXT_KEY)
        .withColumn("end", F.sum(expr("gap + width")).over(running_window).cast("int"))
        .withColumn("start", expr("end - width"))
        .where("value IS NOT NULL")
    )
    max_seed_end = F.max(expr("if(is_seed, end, 0)")).over(text_window.orderBy("start"))
    next_seed = F.min(expr("if(is_seed, start, NULL)")).over(
        text_window.orderBy(desc("start"))
    )
    with_seed_bounds = spans.withColumns(
        {"seeds_reach": max_seed_end, "next_seed": next_seed}
    )
    return with_seed_bounds.where(
        "is_seed OR (seeds_reach <= start AND coalesce(next_seed >= end, true))"
    ).select(*_TEXT_KEY, "kind", "is_seed", "start", "end", "value", "patterns")


def _bootstrap_instances(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for each instance learned by bootstrapping."""
    graph = stage(
        mentions.selectExpr(
            "explode(patterns) AS pattern", "value", "if(is_seed, kind, NULL) AS kind"
        )
        .groupBy("pattern", "value")
        .agg(
            *named_sql_exprs(
                kind="max(kind)", confidence="if(max(kind) IS NULL, NULL, 1D)"
            )
        )
    )
    learned = graph.drop("pattern").limit(0)
    for _ in range(config.iterations):
        labels = stage(
            _classify_instances(stage(_select_reliable_patterns(graph, config)), graph)
        )
        if labels.isEmpty():
            break
        learned = learned.unionByName(labels)
        relabelled = lookup_join(
            graph, labels.toDF("value", "new_kind", "new_confidence"), "value"
        )
        graph = stage(
            relabelled.selectExpr(
                "pattern",
                "value",
                "coalesce(kind, new_kind) AS kind",
                "coalesce(confidence, new_confidence) AS confidence",
            )
        )
    return learned


def _select_reliable_patterns(graph: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the patterns with unlabelled instances that reach ``min_confidence`` for a type."""
    evidence_exprs = ", ".join(
        f"struct(sum(if(kind = '{kind}', confidence, 0)) AS weight, '{kind}' AS kind)"
        for kind in PII_TYPES
    )
    pattern_stats = graph.groupBy("pattern").agg(
        *named_sql_exprs(
            best=f"greatest({evidence_exprs})",
            known="count(kind)",
            unknown="count_if(kind IS NULL)",
        )
    )
    denominator = f"known + {config.unknown_weight}D * unknown + {config.prior_misses}D"
    # Round so that floating-point summation order cannot change the result at the threshold.
    scored = pattern_stats.where("unknown > 0 AND known > 0").selectExpr(
        "pattern", "best.kind", f"round(best.weight / ({denominator}), 9) AS confidence"
    )
    return scored.where(col("confidence") >= config.min_confidence)


def _classify_instances(patterns: DataFrame, graph: DataFrame) -> DataFrame:
    unlabelled = graph.where("kind IS NULL").select("pattern", "value")
    votes = lookup_join(unlabelled, patterns, "pattern", "inner").groupBy(
        "value", "kind"
    )
    scored = votes.agg(
        *named_sql_exprs(
            confidence="round(1 - exp(sum(ln(greatest(1 - confidence, 1e-12)))), 9)"
        )
    )
    best_labels = scored.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best_labels.select("value", "best.kind", "best.confidence")
