"""Validate and parse uploaded order files, and upsert them into the stored order lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, when

from tallyard.functions.names import alias_columns, column, named_sql_exprs
from tallyard.functions.strings import parse_integer, parse_number
from tallyard.operators.joins import lookup_join
from tallyard.operators.ranking import desc_key, top_k
from tallyard.plans.orders.model import with_parsed_dates
from tallyard.runtime.sizing import repartition_by_key
from tallyard.runtime.staging import stage
from tallyard.sources.csv_text import (
    BYTE_ORDER_MARK,
    parse_csv_fields,
    split_csv_records,
    extract_header_line,
)
from tallyard.sources.current_table import CurrentTable

# Maps each CSV header field, in order, to its target column.
UPLOAD_COLUMNS = {
    "Row ID": "row_id",
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Product ID": "product_id",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Product Name": "product_name",
    "Sales": "sales_amount",
    "Quantity": "quantity",
    "Discount": "discount",
    "Profit": "profit",
}
HEADER = ",".join(UPLOAD_COLUMNS)
LINE_COLUMNS = tuple(UPLOAD_COLUMNS.values())

_MERGED_SCHEMA = """row_id bigint, order_id string, order_date date, ship_date date,
    ship_mode string, customer_id string, product_id string, category string, sub_category string,
    product_name string, sales_amount double, quantity bigint, discount double, profit double,
    upload_id bigint, origin string, uploaded_at timestamp_ntz, record_no bigint"""
_VERSION_COLUMNS = ("uploaded_at", "upload_id", "record_no")


@dataclass(frozen=True)
class ParsedUploads:
    """Uploaded files and the typed ``records`` parsed from those with a valid header.

    Invalid records have an error code in ``problem`` and their raw text in ``record``.
    """

    files: DataFrame
    records: DataFrame

    @classmethod
    def of(cls, files: DataFrame) -> "ParsedUploads":
        return cls(files, _parse_typed_records(files))

    def staged(self) -> "ParsedUploads":
        """Materialize the records so that repeated reads do not parse them again."""
        return ParsedUploads(self.files, stage(self.records))

    def checks(self) -> DataFrame:
        """Return each file's validation status, record counts and order date range.

        ``status`` is one of ``empty``, ``bad_header``, ``no_dates`` or ``ok``.
        """
        record_stats = self.records.groupBy("upload_id").agg(
            *named_sql_exprs(
                good="count_if(problem IS NULL)",
                bad="count(problem)",
                undated="count_if(problem IS NULL AND order_date IS NULL)",
                first_date="min(if(problem IS NULL, order_date, NULL))",
                last_date="max(if(problem IS NULL, order_date, NULL))",
            )
        )
        csv_text = column("csv_text")
        is_empty = csv_text.isNull() | csv_text.rlike(
            rf"\A{BYTE_ORDER_MARK}?[\r\n]*+\z"
        )
        has_valid_header = extract_header_line(csv_text).eqNullSafe(HEADER)
        rejection_reason = when(is_empty, "empty").when(~has_valid_header, "bad_header")
        files = self.files.select("upload_id", rejection_reason.alias("refusal"))
        return files.join(record_stats, "upload_id", "left").selectExpr(
            "upload_id",
            "coalesce(refusal, if(first_date IS NULL, 'no_dates', 'ok')) AS status",
            *[
                f"if(refusal IS NULL, coalesce({count_col}, 0), NULL) AS {count_col}_records"
                for count_col in ("good", "bad", "undated")
            ],
            "first_date",
            "last_date",
        )

    def accepted(self) -> DataFrame:
        """Return valid records from files where at least one valid record has an order date."""
        valid_records = self.records.where("problem IS NULL").selectExpr(
            *_VERSION_COLUMNS, *LINE_COLUMNS
        )
        dated_upload_ids = (
            valid_records.where("order_date IS NOT NULL").select("upload_id").distinct()
        )
        return lookup_join(
            valid_records, stage(dated_upload_ids), "upload_id", "left_semi"
        )

    def quarantined_records(self) -> DataFrame:
        """Return the raw text of each invalid record with its rejection ``reason``."""
        invalid_records = self.records.where("problem IS NOT NULL")
        return invalid_records.selectExpr(
            "upload_id", "record_no", "problem AS reason", "record"
        )

    def refused_files(self) -> DataFrame:
        """Return each rejected file in full with its rejection ``reason``."""
        rejected = (
            self.checks()
            .where("status <> 'ok'")
            .selectExpr("upload_id", "status AS reason")
        )
        return rejected.join(self.files, "upload_id")


def _parse_typed_records(files: DataFrame) -> DataFrame:
    files_with_header = files.where(extract_header_line("csv_text") == HEADER)
    # Each file is split by a single task. Repartition to parallelize parsing of large files.
    raw_records = split_csv_records(
        files_with_header, "csv_text", ["uploaded_at", "upload_id"]
    )
    records = repartition_by_key(raw_records, "upload_id", "record_no")
    raw_fields = records.withColumn("fields", parse_csv_fields("record")).selectExpr(
        *_VERSION_COLUMNS,
        "record",
        "size(fields) AS field_count",
        *[
            f"if(get(fields, {index}) IN ('', 'NA'), NULL, get(fields, {index})) AS {name}"
            for index, name in enumerate(LINE_COLUMNS)
        ],
    )
    numeric_exprs = {
        "row_id": parse_integer("row_id"),
        "sales_amount": parse_number("sales_amount", thousands=None),
        "quantity": parse_integer("quantity"),
        "discount": parse_number("discount", thousands=None),
        "profit": parse_number("profit", thousands=None),
    }
    parse_error_cases = " ".join(
        f"WHEN {name} IS NOT NULL AND parsed.{name} IS NULL THEN 'bad_{name}'"
        for name in numeric_exprs
    )
    validation_sql = f"""CASE WHEN field_count <> {len(LINE_COLUMNS)} THEN 'wrong_field_count'
        WHEN row_id IS NULL THEN 'missing_row_id' {parse_error_cases} END"""
    parsed_records = raw_fields.withColumn(
        "parsed", struct(*alias_columns(numeric_exprs))
    )
    typed_records = parsed_records.withColumn(
        "problem", expr(validation_sql)
    ).selectExpr(
        *_VERSION_COLUMNS,
        *[f"parsed.{name}" if name in numeric_exprs else name for name in LINE_COLUMNS],
        "problem",
        "if(problem IS NULL, NULL, record) AS record",
    )
    return with_parsed_dates(typed_records)


def open_merged_lines_table(spark: SparkSession, table_dir: str) -> CurrentTable:
    """Open the table of current order lines, partitioned by ``row_id`` range."""
    return CurrentTable(
        spark, table_dir, _MERGED_SCHEMA, "shiftright(row_id, 24)", buckets=1024
    )


def apply_uploads(
    table: CurrentTable, stored_lines: DataFrame, files: DataFrame
) -> DataFrame:
    """Upsert the accepted records of ``files`` and return the current order lines.

    A new table is initialized from ``stored_lines``. Each line stores the version of its source
    record, so the upsert is idempotent and uploads can be applied in any order.
    """
    latest_records = stage(
        _get_latest_line_versions(ParsedUploads.of(files).staged().accepted())
    )
    initial_lines = with_parsed_dates(stored_lines).selectExpr(
        "*",
        "bigint(NULL) AS upload_id",
        "'stored' AS origin",
        "CAST(NULL AS TIMESTAMP_NTZ) AS uploaded_at",
        "bigint(NULL) AS record_no",
    )
    table.merge(latest_records, _upsert_lines, initial=initial_lines)
    return table.read().drop("uploaded_at", "record_no")


def _get_latest_line_versions(versions: DataFrame) -> DataFrame:
    return top_k(
        versions, 1, [desc_key(name) for name in _VERSION_COLUMNS], ["row_id"]
    ).drop("rank_no")


def _upsert_lines(current: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Upsert ``uploaded`` into ``current``, keeping the latest version of each line.

    Both inputs are unique on ``row_id``, so the joins cannot be skewed.
    """
    uploaded_ids = uploaded.select("row_id")
    matched_lines = current.join(uploaded_ids, "row_id", "left_semi")
    origin = expr("if(origin IN ('stored', 'replaced'), 'replaced', 'added')")
    incoming_lines = uploaded.join(
        matched_lines.select("row_id", "origin"), "row_id", "left"
    )
    latest_lines = _get_latest_line_versions(
        matched_lines.unionByName(incoming_lines.withColumn("origin", origin))
    )
    return current.join(uploaded_ids, "row_id", "left_anti").unionByName(latest_lines)
