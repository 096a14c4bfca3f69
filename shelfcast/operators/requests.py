"""Validate and serve read requests against the result tables, individually or in batch from a request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.conditions import any_of
from shelfcast.functions.numbers import zero_if_null
from shelfcast.functions.reorder import PRIORITIES
from shelfcast.operators.combine import join_lookup, union_by_name
from shelfcast.operators.ranking import SortOrder, get_top_n_per_group
from shelfcast.operators.replenishment import PLAN_COLUMNS, quantity_sort_order
from shelfcast.schemas import FORECASTS

# Supported endpoints, the maximum row limit for those that accept one, and the default limits.
ENDPOINTS = (
    "forecasts",
    "product_forecasts",
    "replenishment",
    "metrics",
    "demand_summary",
)
MAX_LIMITS = {"forecasts": 1000, "product_forecasts": 1000, "replenishment": 500}
DEFAULT_LIMIT = 100
METRICS_LIMIT = 20

FORECAST_FILTERS = ("store_id", "product_id", "category")
ANY_PRIORITY = "ALL"
PRIORITY_FILTERS = (*PRIORITIES, ANY_PRIORITY)


def validate_limit(endpoint: str, limit: int) -> None:
    """Raise ``ValueError`` if ``limit`` is outside the endpoint's allowed range."""
    if not 1 <= limit <= MAX_LIMITS[endpoint]:
        raise ValueError(
            f"the limit for {endpoint} must be from 1 to {MAX_LIMITS[endpoint]}, got {limit}"
        )


def validate_priorities(priorities: Sequence[str]) -> None:
    """Raise ``ValueError`` unless each value is a known priority or ``ALL``."""
    if unknown := [name for name in priorities if name not in PRIORITY_FILTERS]:
        raise ValueError(
            f"unknown priorities {unknown}; use {', '.join(PRIORITY_FILTERS)}"
        )


def filter_by_priority(plan: DataFrame, priority: str) -> DataFrame:
    """Return the plan rows with the given priority, or all rows for ``ALL``."""
    validate_priorities([priority])
    return (
        plan if priority == ANY_PRIORITY else plan.filter(F.col("priority") == priority)
    )


def find_reorders(
    plan: DataFrame, priority: str = ANY_PRIORITY, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return up to ``limit`` reorders with the given priority, largest first."""
    validate_limit("replenishment", limit)
    return (
        filter_by_priority(plan, priority)
        .orderBy(*quantity_sort_order())
        .limit(limit)
        .select(*PLAN_COLUMNS)
    )


def find_forecasts(
    forecasts: DataFrame,
    store_id: str | None = None,
    product_id: str | None = None,
    category: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the first ``limit`` forecasts that match all given filters. Empty filters are ignored.

    Rows are sorted in insertion order if the table has a ``doc_id``, otherwise by date, store and product.
    """
    validate_limit("forecasts", limit)
    for name, value in zip(
        FORECAST_FILTERS, (store_id, product_id, category), strict=True
    ):
        if value:
            forecasts = forecasts.filter(F.col(name) == str(value))
    sort_columns = (
        ["doc_id"] if "doc_id" in forecasts.columns else FORECASTS.response.names
    )
    return (
        forecasts.orderBy(*sort_columns)
        .limit(limit)
        .select(*_forecast_response_columns())
    )


def find_product_forecasts(
    forecasts: DataFrame, product_id: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return up to ``limit`` forecasts for a product. Raise ``LookupError`` if it has none."""
    if not product_id:
        raise ValueError("a product is required")
    product_forecasts = find_forecasts(forecasts, product_id=product_id, limit=limit)
    if product_forecasts.isEmpty():
        raise LookupError(f"no forecasts for product {product_id!r}")
    return product_forecasts


def get_top_reorders_by_priority(
    plan: DataFrame,
    priorities: Sequence[str] = PRIORITY_FILTERS,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the largest reorders for each priority filter, with row numbers. ``ALL`` matches every row."""
    validate_limit("replenishment", limit)
    validate_priorities(priorities)
    exploded = plan.withColumn("priority_filter", _explode_priority_filters())
    filtered = exploded.filter(F.col("priority_filter").isin(list(priorities)))
    top_reorders = get_top_n_per_group(
        filtered, ["priority_filter"], quantity_sort_order(), limit
    )
    return top_reorders.select("priority_filter", "row_no", *PLAN_COLUMNS)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add a validation ``verdict`` and, where it is ``ok``, an ``effective_limit``."""
    endpoint = F.col("endpoint")
    max_limit = F.coalesce(
        *[F.when(endpoint == name, limit) for name, limit in MAX_LIMITS.items()]
    )
    limit = F.when(max_limit.isNotNull(), F.coalesce("row_limit", F.lit(DEFAULT_LIMIT)))
    verdict = (
        F.when(~endpoint.isin(*ENDPOINTS), "unknown_endpoint")
        .when(
            (endpoint == "product_forecasts") & (_param_or_empty("product_id") == ""),
            "missing_product",
        )
        .when(
            (endpoint == "replenishment") & ~F.col("priority").isin(*PRIORITIES),
            "bad_priority",
        )
        .when(~limit.between(1, max_limit), "bad_limit")
        .otherwise("ok")
    )
    effective_limit = F.when(
        verdict == "ok", F.when(endpoint == "metrics", METRICS_LIMIT).otherwise(limit)
    )
    deduplicated = requests.drop("requested_at").distinct()
    return deduplicated.withColumns(
        {"verdict": verdict, "effective_limit": effective_limit}
    )


def build_forecast_responses(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Build the response rows for every valid request to the ``forecasts`` endpoint.

    Only ids are ranked and joined to the requests. The remaining columns are joined back for the returned rows.
    """
    candidates = _explode_filter_combinations(forecasts, FORECAST_FILTERS).select(
        "selection", "doc_id"
    )
    valid_requests = _get_valid_requests(
        requests,
        "forecasts",
        _build_filter_key([_param_or_empty(name) for name in FORECAST_FILTERS]),
    )
    matched_ids = _join_top_matches(
        valid_requests, candidates, ["doc_id"], MAX_LIMITS["forecasts"]
    ).select("request_id", "row_no", "doc_id")
    return matched_ids.join(forecasts.hint("merge"), "doc_id").select(
        "request_id", "row_no", *_forecast_response_columns()
    )


def build_product_responses(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Build the response rows for every valid product request, or one ``not_found`` row if it has no match."""
    valid_requests = _get_valid_requests(
        requests, "product_forecasts", F.col("product_id")
    )
    candidates = forecasts.withColumnRenamed("product_id", "selection")
    responses = _join_top_matches(
        valid_requests, candidates, ["doc_id"], MAX_LIMITS["product_forecasts"], "left"
    )
    has_match = F.col("doc_id").isNotNull()
    return (
        responses.filter(has_match | (F.col("row_no") == 1))
        .withColumnRenamed("selection", "product_id")
        .select(
            "request_id",
            F.when(has_match, F.col("row_no")).otherwise(0).alias("row_no"),
            F.when(has_match, "found").otherwise("not_found").alias("status"),
            *_forecast_response_columns(),
        )
    )


def build_reorder_responses(requests: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the response rows for every valid request to the ``replenishment`` endpoint, largest order first."""
    valid_requests = _get_valid_requests(
        requests, "replenishment", F.coalesce("priority", F.lit(ANY_PRIORITY))
    )
    candidates = plan.withColumn("selection", _explode_priority_filters())
    responses = _join_top_matches(
        valid_requests, candidates, quantity_sort_order(), MAX_LIMITS["replenishment"]
    )
    return responses.select("request_id", "row_no", *PLAN_COLUMNS)


def summarize_responses(
    requests: DataFrame, forecasts: DataFrame, metrics: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return one row per request to any endpoint, with its ``status``, served ids and units, and withheld count.

    The result tables must be loaded with ``line_id`` and ``is_valid``. Each request returns its first matching
    valid records; all matching invalid records count as withheld. ``demand_summary`` sums every parseable forecast.
    """

    def build_candidates(
        result_name: str, df: DataFrame, filter_columns: Sequence[str], units: Column
    ) -> DataFrame:
        exploded = _explode_filter_combinations(df, filter_columns)
        return exploded.select(
            F.lit(result_name).alias("result"),
            "selection",
            "line_id",
            "is_valid",
            units.alias("units"),
        )

    endpoint = F.col("endpoint")
    predicted_units = F.col("predicted_units")
    join_keys = ["result", "selection"]
    candidates = union_by_name(
        [
            build_candidates("forecasts", forecasts, FORECAST_FILTERS, predicted_units),
            build_candidates(
                "replenishment", plan, ["priority"], F.col("reorder_units")
            ),
            build_candidates("metrics", metrics, [], F.lit(0.0)),
        ]
    )
    top_matches = get_top_n_per_group(
        candidates.filter("is_valid"), join_keys, ["line_id"], max(MAX_LIMITS.values())
    )
    pages = top_matches.groupBy(*join_keys).agg(
        F.sort_array(F.collect_list(F.struct("line_id", "units"))).alias("page")
    )
    summary_candidates = build_candidates(
        "demand_summary",
        forecasts.withColumn("is_valid", F.isnotnull(predicted_units)),
        [],
        predicted_units,
    )
    aggregations = [
        F.count_if(~F.col("is_valid")).alias("withheld_rows"),
        F.sum("units").alias("all_units"),
    ]
    totals = candidates.union(summary_candidates).groupBy(*join_keys).agg(*aggregations)

    is_product_request = endpoint == "product_forecasts"
    is_ignored = {
        name: is_product_request & F.lit(name != "product_id")
        for name in FORECAST_FILTERS
    }
    filter_values = [
        F.when(ignored, "").otherwise(_param_or_empty(name))
        for name, ignored in is_ignored.items()
    ]
    result = F.when(
        F.col("verdict") == "ok",
        F.when(is_product_request, "forecasts").otherwise(endpoint),
    )
    filter_key = (
        F.when(result == "forecasts", _build_filter_key(filter_values))
        .when(
            result == "replenishment", _build_filter_key([_param_or_empty("priority")])
        )
        .otherwise(_build_filter_key([]))
    )
    keyed_requests = validate_requests(requests).withColumns(
        {"result": result, "selection": filter_key}
    )
    served_records = F.coalesce(F.slice("page", 1, F.col("effective_limit")), F.array())
    page_units = F.aggregate(
        "served", F.lit(0.0), lambda acc, record: acc + record.units
    )
    is_not_found = is_product_request & F.isnotnull("result") & (F.size("served") == 0)
    return (
        join_lookup(keyed_requests, totals.join(pages, join_keys, "left"), join_keys)
        .withColumn("served", served_records)
        .select(
            "request_id",
            endpoint,
            F.when(is_not_found, "not_found")
            .otherwise(F.col("verdict"))
            .alias("status"),
            F.col("served.line_id").alias("line_ids"),
            F.when(endpoint == "demand_summary", zero_if_null("all_units"))
            .otherwise(page_units)
            .alias("served_units"),
            zero_if_null("withheld_rows").alias("withheld_rows"),
        )
    )


def _explode_filter_combinations(
    df: DataFrame, filter_columns: Sequence[str]
) -> DataFrame:
    """Emit each row once per subset of its non-empty filter columns, so that filtering becomes an equi-join."""
    exploded = df.withColumn(
        "subset", F.explode(F.lit(list(range(2 ** len(filter_columns)))))
    )
    is_set = {
        name: F.bit_get("subset", F.lit(bit)) == 1
        for bit, name in enumerate(filter_columns)
    }
    return exploded.filter(
        ~any_of(is_set[name] & (_param_or_empty(name) == "") for name in is_set)
    ).withColumn(
        "selection",
        _build_filter_key(
            [F.when(is_set[name], F.col(name)).otherwise("") for name in is_set]
        ),
    )


def _join_top_matches(
    requests: DataFrame,
    candidates: DataFrame,
    sort_order: SortOrder,
    max_limit: int,
    how: str = "inner",
) -> DataFrame:
    """Join each request to the top candidates for its ``selection``, with ``row_no`` from 1 to its limit.

    To avoid joining requests to all their matches, each selection is limited to its top rows before
    any shuffle. Requests are then exploded by row number and joined one to one, which also spreads a
    skewed selection over many join keys. Spark estimates the exploded size from the original requests,
    underestimating it by up to 1000x, so a merge hint prevents a broadcast join.
    """
    top_matches = get_top_n_per_group(candidates, ["selection"], sort_order, max_limit)
    exploded_requests = requests.withColumn(
        "row_no", F.explode(F.sequence(F.lit(1), "effective_limit"))
    )
    return join_lookup(
        exploded_requests, top_matches.hint("merge"), ["selection", "row_no"], how
    )


def _get_valid_requests(
    requests: DataFrame, endpoint: str, filter_key: Column
) -> DataFrame:
    valid_requests = validate_requests(
        requests.filter(F.col("endpoint") == endpoint)
    ).filter(F.col("verdict") == "ok")
    return valid_requests.select(
        "request_id", "effective_limit", filter_key.alias("selection")
    )


def _param_or_empty(parameter: str) -> Column:
    """Return the parameter's value, or an empty string if it is null."""
    return F.coalesce(parameter, F.lit(""))


def _build_filter_key(values: Sequence[Column]) -> Column:
    """Concatenate filter values (empty if unset) into a join key. Length prefixes prevent key collisions."""
    return F.concat_ws(
        ":", *[F.octet_length(value).cast("string") for value in values], *values
    )


def _explode_priority_filters() -> Column:
    """Explode a plan row into the two filters it matches: its own priority and ``ALL``."""
    return F.explode(F.array("priority", F.lit(ANY_PRIORITY)))


def _forecast_response_columns() -> list[Column]:
    return [F.col(field.name).cast(field.dataType) for field in FORECASTS.response]
