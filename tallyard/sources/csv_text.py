"""Parse entire CSV files stored in a string column, such as uploads.

Spark's ``from_csv`` parses a single record and does not expose its field count, so records and
fields are split with regular expressions. Lines end in LF or CRLF. Quoted fields may contain commas,
line breaks and doubled quotes; backslashes, and quotes inside unquoted fields, are literal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)

from tallyard.functions.names import ColumnOrName, column, columns
from tallyard.functions.text import find_all

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers never backtrack, so a long field cannot overflow the regex engine's stack.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
# An optional quoted section, then literal text up to the next comma or line ending.
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def _strip_bom(text: ColumnOrName) -> Column:
    text = column(text)
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def extract_header_line(text: ColumnOrName) -> Column:
    """Return the first non-empty record verbatim, or null if there is none."""
    return regexp_substr(_strip_bom(text), lit(_RECORD))


def split_csv_records(
    files_df: DataFrame, text: ColumnOrName, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per non-empty ``record`` after the header, with a 1-based ``record_no``."""
    records = posexplode(find_all(_strip_bom(text), _RECORD)).alias(
        "record_no", "record"
    )
    records_df = files_df.select(*columns(keep_cols), records).where("record_no > 0")
    return records_df.withColumn("record_no", expr("bigint(record_no)"))


def parse_csv_fields(record: ColumnOrName) -> Column:
    """Parse a CSV record into an array of unquoted strings."""
    record = column(record)

    def unquote_field(field: Column) -> Column:
        pattern = rf'(?s)"({_QUOTED_CONTENT})"?+(.*)'
        content = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
        suffix = regexp_extract(field, pattern, 2)
        return when(field.startswith('"'), concat(content, suffix)).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    split_fields = split(record, ",")
    return when(record.contains('"'), transform(raw_fields, unquote_field)).otherwise(
        split_fields
    )
