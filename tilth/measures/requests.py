"""Ad hoc measure queries with arbitrary grouping and filters, using the same semantics as the BI report.

Attributes are written as ``table.column``. A dimension attribute applies only to the fact tables related to that
dimension, and a fact attribute applies only to its own table. If an attribute doesn't apply to a measure, the measure
is not filtered by it and its value is repeated for each of the attribute's members.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.columns import all_of
from tilth.measures.definitions import (
    MEASURES,
    TOTALS,
    Scope,
    measure,
    merge_totals,
    partial_totals,
    group_totals_by_pass,
)
from tilth.model.calendar import CALENDAR, Calendar
from tilth.model.schemas import RELATIONSHIPS, STAR_SCHEMAS
from tilth.operators.joins import (
    attach_totals,
    drill_across,
    cross_join_members,
    join_null_safe,
    salted_lookup_join,
    merge_aggregates,
)
from tilth.sources.scratch import materialize
from tilth.sources.tables import Source, read_star_tables

# Maps each attribute to a single value, a collection of values, or a function that builds a predicate from the column.
Filters = Mapping[str, Any]

_CUSTOMERS = "dim_customer"
_DATE = "dim_date.date"
_PEER_KEYS = {
    Scope.EACH_DIVISION: "dim_division.division_id",
    Scope.EACH_DISTRICT: "dim_district.district_id",
}
_TIME_SCOPES = (Scope.MONTH_BEFORE, Scope.YEAR_TO_DATE)

# The attributes, or whole tables, that each scope removes from the grouping and filters.
_OVERRIDDEN = {
    Scope.AS_ASKED: (),
    Scope.EITHER_PERIOD: ("dim_date.period_flag",),
    Scope.ANY_TICKET_DATE: ("fact_support_tickets.date",),
    Scope.MONTH_BEFORE: ("dim_date",),
    Scope.YEAR_TO_DATE: ("dim_date",),
    Scope.ALL_DIVISIONS: ("dim_division",),
    Scope.EACH_DIVISION: ("dim_division.division_id", "dim_division.division_name"),
    Scope.EACH_DISTRICT: ("dim_district.district_id", "dim_district.district_name"),
}

# The additional grouping attribute that a scope requires.
_ADDED = {**_PEER_KEYS, **dict.fromkeys(_TIME_SCOPES, _DATE)}


def _table_of(attribute: str) -> str:
    return attribute.partition(".")[0]


def _column_of(attribute: str) -> str:
    return attribute.partition(".")[2]


def _keys(attributes: Iterable[str]) -> list[str]:
    """Return table-prefixed column names for the attributes, to avoid collisions with each other or fact columns."""
    return [attribute.replace(".", "_") for attribute in attributes]


def _aliased_attributes(table: str, attributes: Iterable[str]) -> list[Column]:
    table_attrs = [
        attribute for attribute in attributes if _table_of(attribute) == table
    ]
    return [
        F.col(_column_of(attribute)).alias(key)
        for attribute, key in zip(table_attrs, _keys(table_attrs))
    ]


def _applies_to_table(attribute: str, table: str) -> bool:
    attr_table = _table_of(attribute)
    return attr_table == table or (
        attr_table in RELATIONSHIPS and table in RELATIONSHIPS[attr_table].facts
    )


def _filter_condition(filters: Filters, table: str) -> Column:
    """Build a predicate from the filters that apply to the table."""

    def build_predicate(col: Column, criterion: Any) -> Column:
        if callable(criterion):
            return criterion(col)
        values = (
            list(criterion)
            if isinstance(criterion, Collection) and not isinstance(criterion, str)
            else [criterion]
        )
        return col.isin(values) | col.isNull() if None in values else col.isin(values)

    applicable = [
        attribute for attribute in filters if _applies_to_table(attribute, table)
    ]
    return all_of(
        build_predicate(F.col(key), filters[attribute])
        for attribute, key in zip(applicable, _keys(applicable))
    )


def _validate_request(measures: Sequence[str], attributes: Iterable[str]) -> None:
    known = {
        f"{table}.{name}"
        for table, schema in STAR_SCHEMAS.items()
        for name in schema.names
    }
    unknown = [name for name in measures if name not in MEASURES] + [
        name for name in attributes if name not in known
    ]
    if unknown or not measures:
        raise ValueError(
            f"unknown measures or attributes: {', '.join(unknown)}"
            if unknown
            else "name a measure"
        )


def _lazy_table_reader(
    spark: SparkSession, source: Source, calendar: Calendar
) -> Callable[[str], DataFrame]:
    """Return a memoized reader that loads each table on first use, so unused tables may be missing from the source."""
    return cache(lambda name: read_star_tables(spark, source, [name], calendar)[name])


@dataclass(frozen=True)
class _Request:
    """The grouping attributes and filters of a query against the star schema."""

    table: Callable[[str], DataFrame]
    calendar: Calendar
    by: tuple[str, ...]
    filters: Filters

    def without(
        self, should_drop: Callable[[str], bool], *, adding: Sequence[str] = ()
    ) -> "_Request":
        remaining_filters = {
            name: criterion
            for name, criterion in self.filters.items()
            if not should_drop(name)
        }
        return replace(
            self,
            by=(*[name for name in self.by if not should_drop(name)], *adding),
            filters=remaining_filters,
        )

    def widened(self, scope: Scope) -> "_Request":
        """Return a copy of the request with the scope's grouping and filter overrides applied."""
        overridden = _OVERRIDDEN[scope]
        added = [_ADDED[scope]] if scope in _ADDED else []
        return self.without(
            lambda name: name in overridden or _table_of(name) in overridden,
            adding=added,
        )

    def keys_reaching(self, table: str) -> list[str]:
        return _keys(
            attribute for attribute in self.by if _applies_to_table(attribute, table)
        )

    def partial(
        self, table: str, total_names: Sequence[str], attributes: Iterable[str]
    ) -> DataFrame:
        """Pre-aggregate the table to the grain of the attributes that apply to it.

        Small dimensions are joined before aggregation. The customer dimension is joined afterwards, because it grows
        with the business and a fact table may be heavily skewed towards one customer. If a customer can still have an
        unbounded number of rows after aggregation (one per device or per value of a fact column), the join is salted.
        """
        applicable = [
            attribute
            for attribute in dict.fromkeys(attributes)
            if _applies_to_table(attribute, table)
        ]
        dimensions = [
            name for name in dict.fromkeys(map(_table_of, applicable)) if name != table
        ]

        def read_dimension(dimension: str) -> DataFrame:
            return self.table(dimension).select(
                *RELATIONSHIPS[dimension].keys,
                *_aliased_attributes(dimension, applicable),
            )

        df = self.table(table).select("*", *_aliased_attributes(table, applicable))
        for dimension in dimensions:
            if dimension != _CUSTOMERS:
                df = df.join(
                    read_dimension(dimension),
                    list(RELATIONSHIPS[dimension].keys),
                    "left",
                )
        grain = [key for key in _keys(applicable) if key in df.columns]
        if _CUSTOMERS not in dimensions:
            return partial_totals(df, total_names, grain, self.calendar)
        partial_df = partial_totals(
            df, total_names, [*grain, "customer_id"], self.calendar
        )
        if TOTALS[total_names[0]].distinct or table in map(_table_of, applicable):
            salt_cols = [
                *grain,
                *[name for name in total_names if TOTALS[name].distinct],
            ]
            return salted_lookup_join(
                partial_df, read_dimension(_CUSTOMERS), ["customer_id"], salt_cols
            )
        return partial_df.join(read_dimension(_CUSTOMERS), "customer_id", "left")

    def totals(
        self, partial_df: DataFrame, table: str, total_names: Sequence[str]
    ) -> DataFrame:
        """Filter and merge partial totals per group. Filters are on grouping keys, which allows predicate pushdown."""
        return merge_totals(
            partial_df.filter(_filter_condition(self.filters, table)),
            total_names,
            self.keys_reaching(table),
        )

    def members(self, table: str) -> DataFrame:
        """Return the distinct combinations of a table's grouping attributes that pass its own filters."""
        subrequest = self.without(lambda attribute: _table_of(attribute) != table)
        df = self.table(table).select(
            _aliased_attributes(
                table, dict.fromkeys([*subrequest.by, *subrequest.filters])
            )
        )
        return (
            df.filter(_filter_condition(subrequest.filters, table))
            .select(_keys(dict.fromkeys(subrequest.by)))
            .distinct()
        )


def _time_intelligence_totals(
    request: _Request, daily_df: DataFrame, total_names: Sequence[str]
) -> DataFrame:
    """Compute each group's prior-month or year-to-date totals, including dates outside the date filters."""
    [date_key], total = _keys([_DATE]), TOTALS[total_names[0]]
    group_keys = _keys(
        attribute for attribute in request.by if _table_of(attribute) == "dim_date"
    )
    dates_df = replace(request, by=(*request.by, _DATE)).members("dim_date")
    if total.scope is Scope.YEAR_TO_DATE:
        ranges_df = (
            dates_df.groupBy(group_keys)
            .agg(F.max(date_key).alias("_to"))
            .withColumn("_from", F.trunc("_to", "year"))
        )
    else:
        # Extend a month-end date to the end of the prior month, which may have more days.
        range_start = F.add_months(date_key, -1)
        range_end = F.when(
            F.col(date_key) == F.last_day(date_key), F.last_day(range_start)
        ).otherwise(range_start)
        ranges_df = dates_df.withColumns({"_from": range_start, "_to": range_end})
    bridge_df = ranges_df.select(
        *group_keys, F.explode(F.sequence("_from", "_to")).alias("_day")
    ).distinct()
    shifted_df = daily_df.withColumnRenamed(date_key, "_day").join(bridge_df, "_day")
    return merge_totals(shifted_df, total_names, request.keys_reaching(total.table))


def _peer_totals(
    request: _Request, member_totals_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Collect one total per member of a geography dimension into an array for ranking, using zero for missing totals."""
    attribute = _PEER_KEYS[TOTALS[names[0]].scope]
    [member_key] = _keys([attribute])
    matched_df = member_totals_df.filter(F.col(member_key).isNotNull())
    arrays_df = matched_df.groupBy(matched_df.drop(member_key, *names).columns).agg(
        *[F.collect_list(n).alias(n) for n in names]
    )
    num_members = (
        request.table(_table_of(attribute)).agg(F.count("*").cast("int")).scalar()
    )
    return arrays_df.withColumns(
        {
            name: F.concat(name, F.array_repeat(F.lit(0), num_members - F.size(name)))
            for name in names
        }
    )


def _scoped_totals(
    request: _Request, table: str, total_names: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield one DataFrame of totals per scope, all from a single pass over the table at the finest grain required."""
    names_by_scope: dict[Scope, list[str]] = {}
    for name in total_names:
        scope = TOTALS[name].scope
        is_noop = scope not in _ADDED and request.widened(scope) == request
        names_by_scope.setdefault(Scope.AS_ASKED if is_noop else scope, []).append(name)

    scoped_requests = [request.widened(scope) for scope in names_by_scope]
    partial_df = request.partial(
        table,
        total_names,
        [name for req in scoped_requests for name in (*req.by, *req.filters)],
    )
    if len(names_by_scope) > 1:
        common_filters = {
            k: v
            for k, v in request.filters.items()
            if all(k in req.filters for req in scoped_requests)
        }
        partial_df = materialize(
            partial_df.filter(_filter_condition(common_filters, table))
        )
    for scoped_request, (scope, scoped_names) in zip(
        scoped_requests, names_by_scope.items()
    ):
        totals_df = scoped_request.totals(partial_df, table, scoped_names)
        if scope in _PEER_KEYS:
            totals_df = _peer_totals(request, totals_df, scoped_names)
        elif scope in _TIME_SCOPES:
            totals_df = _time_intelligence_totals(request, totals_df, scoped_names)
        yield totals_df


def _expand_to_all_members(request: _Request, totals_df: DataFrame) -> DataFrame:
    """Return the group keys of ``totals_df``, expanded across all members of the grouping attributes it lacks."""
    missing_attrs = [
        attribute
        for attribute, key in zip(request.by, _keys(request.by))
        if key not in totals_df.columns
    ]
    groups_df = totals_df.select(
        [key for key in _keys(request.by) if key in totals_df.columns]
    )
    for table in sorted(set(map(_table_of, missing_attrs))):
        members_df = request.members(table)
        join_keys = [key for key in members_df.columns if key in groups_df.columns]
        groups_df = (
            join_null_safe(groups_df, members_df, join_keys)
            if join_keys
            else cross_join_members(groups_df, members_df)
        )
    return groups_df


def adhoc_measure_query(
    spark: SparkSession,
    source: Source,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("dim_division.division_name", "dim_date.year_month"),
    filters: Filters | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Evaluate measures with the given grouping and filters. Defaults to all 33 measures per division and month.

    Returns one row per group with at least one non-null measure. Fact rows with no matching dimension key form a null
    group. Grouping columns keep their unqualified name unless it is ambiguous. Some measures override the filter
    context: period measures ignore ``period_flag`` or the ticket date, growth and year-to-date measures read dates
    outside the date filters, revenue share is relative to all divisions, and ranks cover all divisions or districts
    regardless of name or id. A measure's value for a group never depends on which other measures are requested.
    """
    request = _Request(
        _lazy_table_reader(spark, source, calendar),
        calendar,
        tuple(dict.fromkeys(by)),
        filters or {},
    )
    _validate_request(measures, [*request.by, *request.filters])
    keys = _keys(request.by)
    primary_totals = {MEASURES[name].totals[0] for name in measures}

    full_grain_dfs, coarse_grain_dfs = [], []
    for table, total_names in group_totals_by_pass(measures):
        for totals_df in _scoped_totals(request, table, total_names):
            if set(keys) <= set(totals_df.columns):
                full_grain_dfs.append(totals_df)
            elif primary_totals.intersection(totals_df.columns):
                coarse_grain_dfs.append(materialize(totals_df))
                full_grain_dfs.append(
                    _expand_to_all_members(request, coarse_grain_dfs[-1])
                )
            else:
                coarse_grain_dfs.append(totals_df)
    groups_df = merge_aggregates(full_grain_dfs, keys)
    for totals_df in coarse_grain_dfs:
        join_keys = [key for key in keys if key in totals_df.columns]
        groups_df = (
            join_null_safe(groups_df, totals_df, join_keys, "left")
            if join_keys
            else attach_totals(groups_df, totals_df)
        )

    short_names = [_column_of(attribute) for attribute in request.by]
    group_cols = [
        F.col(key).alias(name if short_names.count(name) == 1 else key)
        for key, name in zip(keys, short_names)
    ]
    result_df = groups_df.select(*group_cols, *map(measure, dict.fromkeys(measures)))
    return result_df.dropna(how="all", subset=list(measures)) if keys else result_df


def compare_slices(
    spark: SparkSession,
    source: Source,
    measures: Sequence[str],
    slices: Mapping[str, Filters],
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return one row of measures per named filter set, sharing table scans across all slices.

    Measures that override the filter context can't share scans; use ``adhoc_measure_query`` for those.
    """
    attributes = [attribute for filters in slices.values() for attribute in filters]
    _validate_request(measures, attributes)
    request = _Request(_lazy_table_reader(spark, source, calendar), calendar, (), {})
    aggregates = []
    for table, total_names in group_totals_by_pass(measures):
        if any(TOTALS[name].scope is not Scope.AS_ASKED for name in total_names):
            raise ValueError(
                "period, growth, rank and share measures need adhoc_measure_query"
            )
        matched_slices = F.array(
            *[
                F.when(_filter_condition(filters, table), name)
                for name, filters in slices.items()
            ]
        )
        partial_df = request.partial(table, total_names, attributes).withColumn(
            "slice_name", F.explode(matched_slices)
        )
        aggregates.append(
            merge_totals(
                partial_df.filter(F.col("slice_name").isNotNull()),
                total_names,
                ["slice_name"],
            )
        )
    spine_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(slices))).alias("slice_name")
    )
    return drill_across(spine_df, aggregates, ["slice_name"]).select(
        "slice_name", *map(measure, measures)
    )
