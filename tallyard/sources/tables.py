"""Input table schemas and readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard.runtime.files import escape_glob_path

SPEND_PREFIX = "purch_"
# Grocery categories, in column order.
SPEND_CATEGORIES = (
    "beef",
    "chicken",
    "seafood",
    "protein_other",
    "sugar",
    "frozen",
    "carbs_junk",
    "carbs_whole",
    "cans",
    "dairy",
    "prep",
    "fruit",
    "veg",
)

SCHEMAS = {
    "order_lines": """row_id bigint, order_id string, order_date string, ship_date string,
        ship_mode string, customer_id string, product_id string, category string,
        sub_category string, product_name string, sales_amount double, quantity bigint,
        discount double, profit double""",
    "order_customers": """customer_id string, segment string, country string, city string,
        state_name string, postal_code string, sales_region string""",
    "order_returns": "order_id string, returned string",
    "order_uploads": """upload_id bigint, file_name string, uploaded_at timestamp_ntz,
        csv_text string""",
    "review_dump": "line_no bigint, raw_line binary",
    "food_reviews": """review_id bigint, product_id string, user_id string, score string,
        review_time timestamp_ntz, review_text string""",
    "word_lists": "list_name string, word string, replacement string, weight double",
    "phrase_lists": "list_name string, phrase string, weight double",
    "short_reviews": "review_id bigint, review_text string",
    "shopper_visits": """row_no bigint, cust_id string, week_no double, brand string,
        store_choice string, gender string, age_bins string, educ string, income_level string,
        density_cat string, kids bigint, visits bigint, store1_dist double, store2_dist double,
        store1_rtg double, store2_rtg double""",
    "shopper_spend": "row_no bigint, cust_id string, "
    + ", ".join(f"{SPEND_PREFIX}{category} double" for category in SPEND_CATEGORIES),
    "league_matches": """match_no bigint, season string, league_name string, tier bigint,
        match_date date, match_name string, home_team_name string, attendance bigint""",
    "league_standings": """standing_no bigint, season string, league_name string, tier bigint,
        team_name string, final_position bigint, points bigint, goals_for bigint,
        goals_against bigint, goal_difference bigint""",
    "metro_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
}

# Maximum bytes per micro-batch, so that a backlog is committed incrementally.
BATCH_BYTES = 256 << 30


class InputError(ValueError):
    """Raised when a job's input is unreadable or invalid."""


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Validate that the table is readable and has all declared columns, then call ``read_table``."""
    path = get_table_path(data_dir, name)
    try:
        actual_cols = spark.read.parquet(path).columns
    except Exception as error:
        raise InputError(f"Cannot read {name} from {path}.") from error
    missing_cols = [
        field
        for field in StructType.fromDDL(SCHEMAS[name]).names
        if field not in actual_cols
    ]
    if missing_cols:
        raise InputError(f"{name} lacks the columns {missing_cols}.")
    return read_table(spark, data_dir, name)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table's files as a stream, in arrival order."""
    # The file source rejects a single-file path but accepts a glob pattern that matches it.
    escaped_dir = escape_glob_path(str(data_dir))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(get_table_path(escaped_dir, "{" + name + "}"))
