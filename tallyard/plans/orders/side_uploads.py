"""Parse and validate customer and returns uploads, resolving columns from each file's header."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_except, coalesce, expr, lit, struct

from tallyard.functions.names import named_sql_exprs, sql_string_literal
from tallyard.operators.joins import flag_matches
from tallyard.operators.windows import with_group_stats
from tallyard.plans.orders.model import CUSTOMER_DETAIL_COLUMNS, OrderData
from tallyard.runtime.sizing import repartition_by_key
from tallyard.runtime.staging import stage
from tallyard.sources.csv_text import (
    parse_csv_fields,
    split_csv_records,
    extract_header_line,
)

# Mappings from CSV header to output column name, one per file type.
CUSTOMER_HEADERS = {
    "Customer ID": "customer_id",
    "Segment": "segment",
    "Country": "country",
    "City": "city",
    "State": "state_name",
    "Postal Code": "postal_code",
    "Region": "sales_region",
}
RETURN_HEADERS = {"Order ID": "order_id", "Returned": "returned"}
RETURN_STATUSES = ("bad_fields", "no_order_id", "repeat", "unknown_order", "ok")

TableBuilders = dict[str, Callable[[], DataFrame]]


def build_customer_tables(files: DataFrame) -> TableBuilders:
    """Return builders for the customer, quarantine and file report tables.

    ``files`` must have ``file`` and ``csv_text`` columns. If a customer has conflicting records,
    the one whose detail columns sort last is kept.
    """
    files_with_header = _with_header(files, CUSTOMER_HEADERS)
    reason_sql = f"""CASE WHEN field_count <> {len(CUSTOMER_HEADERS)} THEN 'wrong_field_count'
        WHEN customer_id IS NULL THEN 'missing_customer_id' END AS reason"""
    parsed_records = _records(
        files_with_header.where("size(lacking) = 0"), CUSTOMER_HEADERS, ["file"]
    )
    records = stage(parsed_records.selectExpr("*", reason_sql))

    details_sql = f"max(struct({', '.join(CUSTOMER_DETAIL_COLUMNS)}))"
    valid_by_customer = records.where("reason IS NULL").groupBy("customer_id")
    customers = valid_by_customer.agg(
        *named_sql_exprs(details=details_sql, records="count(*)")
    )
    null_count_exprs = {
        f"missing_{name}": f"count_if(reason IS NULL AND {name} IS NULL)"
        for name in CUSTOMER_DETAIL_COLUMNS
    }
    counts = records.groupBy("file").agg(
        *named_sql_exprs(
            good_records="count_if(reason IS NULL)",
            bad_records="count(reason)",
            missing_customer_id="count_if(reason = 'missing_customer_id')",
            **null_count_exprs,
        )
    )
    report = files_with_header.selectExpr("file", "size(lacking) = 0 AS accepted").join(
        counts, "file", "left"
    )
    rejected_files = files_with_header.where("size(lacking) > 0").selectExpr(
        "file", "'lacks ' || array_join(lacking, ', ') AS reason", "csv_text"
    )
    invalid_records = records.where("reason IS NOT NULL").select(
        "file", "record_no", "reason", "record"
    )
    return {
        "customers": lambda: customers.select("customer_id", "details.*", "records"),
        "quarantined_records": lambda: invalid_records,
        "refused_files": lambda: rejected_files,
        "file_report": lambda: report.fillna(0),
    }


def parse_return_records(uploads: DataFrame, data: OrderData) -> DataFrame:
    """Parse returns files, assigning each record its first matching ``RETURN_STATUSES`` value."""
    arrival_cols = ["uploaded_at", "upload_id", "record_no"]
    parsed_records = _records(
        _check_return_headers(uploads).where("is_returns_file"),
        RETURN_HEADERS,
        arrival_cols,
    )
    field_exprs = {
        name: expr(f"if(field_count = 2, {name}, NULL)")
        for name in RETURN_HEADERS.values()
    }
    records = stage(
        parsed_records.withColumns({**field_exprs, "arrival": struct(*arrival_cols)})
    )
    enriched = with_group_stats(records, ["order_id"], first_arrival="min(arrival)")
    enriched = flag_matches(
        enriched, data.lines, "order_id", "is_known", hot_keys_in=records
    )
    enriched = flag_matches(
        enriched, data.returns, "order_id", "is_stored", hot_keys_in=records
    )
    status_sql = """CASE WHEN field_count <> 2 THEN 'bad_fields'
        WHEN order_id IS NULL THEN 'no_order_id' WHEN arrival > first_arrival THEN 'repeat'
        WHEN is_known = 0 THEN 'unknown_order' ELSE 'ok' END AS status"""
    return enriched.selectExpr(
        *arrival_cols[1:],
        "order_id",
        "returned",
        status_sql,
        "is_stored = 1 AS already_returned",
        "record",
    )


def build_return_tables(uploads: DataFrame, records: DataFrame) -> TableBuilders:
    """Return builders for the returned orders, quarantine and upload report tables.

    ``records`` is the output of ``parse_return_records``.
    """
    counts = records.groupBy("upload_id").agg(
        *named_sql_exprs(
            **{status: f"count_if(status = '{status}')" for status in RETURN_STATUSES}
        )
    )
    files = _check_return_headers(uploads).select(
        "upload_id", "file_name", "is_returns_file"
    )
    deduplicated = records.where("status IN ('ok', 'unknown_order')")
    invalid_records = records.where("order_id IS NULL").withColumnRenamed(
        "status", "reason"
    )
    return {
        "order_returns": lambda: deduplicated.selectExpr(
            "order_id", "'Yes' AS returned"
        ),
        "quarantined_records": lambda: invalid_records.select(
            "upload_id", "record_no", "reason", "record"
        ),
        "upload_report": lambda: files.join(counts, "upload_id", "left").fillna(0),
    }


def _check_return_headers(uploads: DataFrame) -> DataFrame:
    header_match_sql = (
        f"size(lacking) = 0 AND size(header) = {len(RETURN_HEADERS)} AS is_returns_file"
    )
    return _with_header(uploads, RETURN_HEADERS).selectExpr("*", header_match_sql)


def _with_header(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Add each file's parsed ``header`` array and its missing required headers as ``lacking``."""
    header_fields = coalesce(parse_csv_fields("header"), array())
    files_with_header = files.withColumn(
        "header", extract_header_line("csv_text")
    ).withColumn("header", header_fields)
    return files_with_header.withColumn(
        "lacking", array_except(lit(list(headers)), "header")
    )


def _records(
    files: DataFrame, headers: Mapping[str, str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Parse each ``record`` into columns and a ``field_count``; empty and ``NA`` become null."""
    key_cols = [name for name in passthrough_cols if name != "record_no"]
    raw_records = repartition_by_key(
        split_csv_records(files, "csv_text", [*key_cols, "header"]),
        *key_cols,
        "record_no",
    )
    index_exprs = {
        name: f"int(array_position(header, {sql_string_literal(header)})) - 1"
        for header, name in headers.items()
    }
    field_exprs = {
        name: f"nullif(nullif(get(fields, {index}), ''), 'NA')"
        for name, index in index_exprs.items()
    }
    return raw_records.withColumn("fields", parse_csv_fields("record")).select(
        *key_cols,
        "record_no",
        "record",
        *named_sql_exprs(field_count="size(fields)", **field_exprs),
    )
