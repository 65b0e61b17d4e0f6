"""Datasets for the dashboard's filters and chart builder."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyard.functions.names import columns, named_sql_exprs, quote
from tallyard.functions.numbers import MONEY_DIGITS, round_half_even
from tallyard.operators.aggregates import aggregate_by, date_domain, facet_domains
from tallyard.operators.columns import require_kind
from tallyard.operators.distributions import box_outliers, box_stats, histogram
from tallyard.operators.filters import drop_nulls
from tallyard.operators.ranking import desc_key, top_k, with_rank
from tallyard.operators.reshape import pivot_longer, union_with_label
from tallyard.operators.windows import assign_ranges, with_row_number
from tallyard.plans.orders.model import OrderData, DashboardFilter, roll_up_orders
from tallyard.plans.orders.sales import aggregate_daily_sales

TOP_GROUPS = 25
CHART_KINDS = ("scatter", "line", "bar", "histogram", "box", "outliers")
BIN_COUNTS = range(5, 101)
_GRAIN_KEYS = {"line": "row_id", "order": "order_id"}


def filter_choices(data: OrderData) -> DataFrame:
    """Return the segments, regions, categories and dates present in the order lines."""
    customer_totals = data.customer_totals("segment", "sales_region")
    daily_sales = aggregate_daily_sales(data.lines)
    return (
        facet_domains(customer_totals, ["segment", "sales_region"])
        .union(facet_domains(daily_sales, ["category"]))
        .union(date_domain(daily_sales, "order_date"))
    )


@dataclass(frozen=True)
class ChartBuilder:
    """Build chart data at ``line`` or ``order`` grain from optionally filtered order lines.

    Each chart validates its column types and drops rows with a null in any required column.
    Only the scatter chart keeps rows with a null group.
    """

    lines: DataFrame
    grain: str = "line"

    def __post_init__(self):
        if self.grain not in _GRAIN_KEYS:
            raise ValueError(
                f"The grain is one of {sorted(_GRAIN_KEYS)}, not {self.grain!r}."
            )

    @property
    def key(self) -> str:
        """The key column that identifies a row at this grain."""
        return _GRAIN_KEYS[self.grain]

    def _rows(self, measure: str, group: str | None = None) -> DataFrame:
        df = self.lines if self.grain == "line" else roll_up_orders(self.lines)
        require_kind(df, measure, "numeric")
        if group is None:
            return df
        require_kind(df, group, "text")
        return drop_nulls(df, group)

    def scatter(
        self, x: str, y: str, group: str | None = None, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return points with non-null x and y, plus the optional group and ``carry`` columns."""
        df = self._rows(y)
        if group:
            require_kind(df, group, "text")
        require_kind(df, x, "date", "numeric")
        output_cols = dict.fromkeys(
            [self.key, *([group] if group else []), x, y, *carry]
        )
        return drop_nulls(df, x, y).select(*columns(output_cols))

    def line(
        self, x: str, y: str, group: str | None = None, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``scatter`` points with global and per-series row numbers, ordered by x."""
        points = self.scatter(x, y, group, carry)
        points = drop_nulls(points, group) if group else points
        sort_keys = [x, self.key]
        numbered = with_row_number(
            assign_ranges(points, sort_keys), sort_keys, name="point_no"
        )
        if group:
            numbered = with_row_number(numbered, sort_keys, [group], "series_point_no")
        else:
            numbered = numbered.selectExpr("*", "point_no AS series_point_no")
        output_cols = [self.key, "point_no", "series_point_no", *points.columns[1:]]
        return numbered.select(*columns(output_cols))

    def bars(
        self,
        group: str,
        measure: str,
        aggregations: Sequence[str],
        top_n: int = TOP_GROUPS,
        empty_groups: bool = True,
    ) -> DataFrame:
        """Return the ``top_n`` groups for each aggregation: sum, mean, median or count.

        ``empty_groups`` controls whether to include groups whose measure is entirely null.
        """
        df = self._rows(measure, group)
        df = df if empty_groups else drop_nulls(df, measure)
        aggregated = aggregate_by(df, [group], measure, aggregations)
        amounts = pivot_longer(aggregated, aggregations, "aggregation", "amount")
        amount_desc = desc_key(round_half_even("amount", MONEY_DIGITS))
        return top_k(amounts, top_n, [amount_desc, group], ["aggregation"]).select(
            *columns(["aggregation", "rank_no", group]),
            *named_sql_exprs(amount="double(amount)"),
        )

    def histogram(self, measure: str, bins: int = 30) -> DataFrame:
        """Count rows per equal-width bin of a measure, as ``line_count`` or ``order_count``."""
        if bins not in BIN_COUNTS:
            raise ValueError(f"Choose from {BIN_COUNTS[0]} to {BIN_COUNTS[-1]} bins.")
        counts = histogram(self._rows(measure), measure, bins)
        return counts.withColumnRenamed("frequency", f"{self.grain}_count")

    def boxes(self, measure: str, group: str) -> DataFrame:
        """Compute box-plot statistics of a measure per group."""
        return box_stats(self._rows(measure, group), measure, [group])

    def outliers(self, measure: str, group: str) -> DataFrame:
        """Return the points outside their group's box-plot fences (see ``boxes``)."""
        output_cols = dict.fromkeys([self.key, group, measure])
        return box_outliers(
            self._rows(measure, group).select(*columns(output_cols)), measure, [group]
        )


@dataclass(frozen=True)
class ChartSpec:
    """User-selected chart configuration. Only scatter and line charts use ``x``."""

    kind: str
    measure: str
    grain: str = "line"
    x: str | None = None
    group: str | None = None
    aggregation: str = "sum"
    bins: int = 30

    def __post_init__(self):
        if self.kind not in CHART_KINDS:
            raise ValueError(f"A chart is one of {CHART_KINDS}, not {self.kind!r}.")
        required_field = {"scatter": "x", "line": "x", "histogram": "bins"}.get(
            self.kind, "group"
        )
        if getattr(self, required_field) is None:
            raise ValueError(f"A {self.kind} chart needs its {required_field}.")

    def of(self, lines: DataFrame) -> DataFrame:
        """Build this chart's data from already filtered order lines."""
        builder = ChartBuilder(lines, self.grain)
        match self.kind:
            case "scatter":
                return builder.scatter(self.x, self.measure, self.group)
            case "line":
                return builder.line(self.x, self.measure, self.group)
            case "bar":
                return builder.bars(
                    self.group, self.measure, [self.aggregation], empty_groups=False
                )
            case "histogram":
                return builder.histogram(self.measure, self.bins)
            case "box":
                return builder.boxes(self.measure, self.group)
            case _:
                return builder.outliers(self.measure, self.group)


def build_filtered_chart(
    data: OrderData, filters: DashboardFilter, spec: ChartSpec
) -> DataFrame:
    """Build chart data, applying the dashboard filters before any roll-up to order grain."""
    return spec.of(data.model(filters))


def build_chart_marks(
    lines: DataFrame, bar_spec: ChartSpec, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the ``bar``, ``histogram`` and ``box`` tables of one grain, with one row per mark."""
    df = lines if bar_spec.grain == "line" else roll_up_orders(lines)
    group_counts = df.groupBy(bar_spec.group).agg(
        *named_sql_exprs(n=f"count({quote(bar_spec.measure)})")
    )
    box_group = tables["box"].columns[0]
    marks = {
        "bar": tables["bar"]
        .join(group_counts, bar_spec.group)
        .selectExpr(
            "rank_no",
            quote(bar_spec.group),
            "n",
            "double(NULL)",
            "amount",
            "double(NULL)",
        ),
        "histogram": tables["histogram"].selectExpr(
            "bin_no",
            "string(NULL)",
            f"{bar_spec.grain}_count",
            "bin_low",
            "double(NULL)",
            "bin_high",
        ),
        "box": with_rank(tables["box"], [box_group]).selectExpr(
            "rank_no", quote(box_group), "n", "q1", "median", "q3"
        ),
    }
    output_cols = ("mark_no", "label", "n", "low", "amount", "high")
    return union_with_label(
        "chart", {kind: table.toDF(*output_cols) for kind, table in marks.items()}
    )
