"""Explicit schemas and keys for every table and CSV feed. Schemas are never inferred on read."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT, BOOLEAN = StringType(), BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

SERIES = ["store_id", "product_id"]
SALE_KEY = ["sale_date", *SERIES]
SCORE_KEY = [*SALE_KEY, "model"]
FILE_KEY = ["feed", "file_name"]

# Maps Spanish CSV column names to canonical field names.
HEADER_ALIASES = {
    "fecha": "sale_date",
    "tienda_id": "store_id",
    "tienda": "store_name",
    "ciudad": "city",
    "producto_id": "product_id",
    "producto": "product_name",
    "categoria": "category",
    "unidades_vendidas": "units_sold",
    "precio_unitario": "unit_price",
    "ingresos": "revenue",
    "stock_actual": "stock_on_hand",
    "temperatura_media": "avg_temp",
    "lluvia_mm": "rain_mm",
    "promocion_activa": "promo_active",
    "descuento": "discount",
    "tipo_promocion": "promo_type",
    "nombre_evento": "event_name",
    "impacto_estimado": "event_impact",
    "unidades_previstas": "predicted_units",
    "intervalo_inferior": "lower_units",
    "intervalo_superior": "upper_units",
    "modelo": "model",
    "MAE": "mae",
    "RMSE": "rmse",
    "R2": "r2",
    "fecha_entrenamiento": "trained_at",
    "estado": "status",
    "demanda_7d_prevista": "demand_7d",
    "stock_objetivo": "target_stock",
    "unidades_a_reponer": "reorder_units",
    "prioridad": "priority",
}


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


@dataclass(frozen=True)
class SourceFeed:
    """An input feed delivered as CSV files and stored as a table of versioned rows."""

    name: str
    table: str
    members: tuple[str, ...]
    fields: StructType
    extra_fields: tuple[str, ...] = ("record_id",)

    @property
    def file_fields(self) -> list[str]:
        """The default CSV column order. A header may also include ``extra_fields``."""
        return self.fields.names

    @property
    def required(self) -> list[str]:
        """The key fields, which must be non-null to identify a row."""
        return self.key

    @property
    def key(self) -> list[str]:
        """The natural key: ``sale_date`` plus the feed's entity columns."""
        return ["sale_date", *self.members]


SALES = SourceFeed(
    name="sales",
    table="daily_sales",
    members=("store_id", "product_id"),
    fields=struct(
        sale_date=DATE,
        store_id=TEXT,
        store_name=TEXT,
        city=TEXT,
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        units_sold=BIGINT,
        unit_price=DOUBLE,
        revenue=DOUBLE,
        stock_on_hand=BIGINT,
    ),
)
WEATHER = SourceFeed(
    name="weather",
    table="store_weather",
    members=("store_id",),
    fields=struct(
        sale_date=DATE, store_id=TEXT, city=TEXT, avg_temp=DOUBLE, rain_mm=DOUBLE
    ),
)
PROMOTIONS = SourceFeed(
    name="promotions",
    table="promotions",
    members=("product_id",),
    fields=struct(
        sale_date=DATE,
        product_id=TEXT,
        promo_active=INT,
        discount=DOUBLE,
        promo_type=TEXT,
    ),
)
EVENTS = SourceFeed(
    name="events",
    table="city_events",
    members=("city",),
    fields=struct(sale_date=DATE, city=TEXT, event_name=TEXT, event_impact=DOUBLE),
)
CONTEXT_FEEDS = (WEATHER, PROMOTIONS, EVENTS)
SOURCE_FEEDS = (SALES, *CONTEXT_FEEDS)


class Context(NamedTuple):
    """The three feeds used to enrich sales, including all row versions, in ``CONTEXT_FEEDS`` order."""

    weather: DataFrame
    promotions: DataFrame
    events: DataFrame


@dataclass(frozen=True)
class ResultFeed:
    """An output feed exported as CSV files and stored in a serving table for consumers.

    ``file_fields`` is the default CSV column order; a header may also include ``extra_fields``.
    ``response`` is the schema served to consumers; its fields must be non-null unless listed in ``optional``.
    """

    name: str
    file_fields: tuple[str, ...]
    response: StructType
    optional: tuple[str, ...] = ()
    extra_fields: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The response fields that must be non-null."""
        return [name for name in self.response.names if name not in self.optional]


Feed = SourceFeed | ResultFeed

_FORECAST_VALUES_SCHEMA = struct(
    store_id=TEXT,
    product_id=TEXT,
    category=TEXT,
    predicted_units=DOUBLE,
    lower_units=DOUBLE,
    upper_units=DOUBLE,
    model=TEXT,
)
_FORECAST_SCHEMA = _concat_schemas(struct(sale_date=TEXT), _FORECAST_VALUES_SCHEMA)
_PLAN_SCHEMA = struct(
    store_id=TEXT,
    product_id=TEXT,
    category=TEXT,
    demand_7d=DOUBLE,
    stock_on_hand=DOUBLE,
    target_stock=DOUBLE,
    reorder_units=DOUBLE,
    priority=TEXT,
)

FORECASTS = ResultFeed(
    name="forecasts",
    file_fields=tuple(_FORECAST_SCHEMA.names),
    response=_FORECAST_SCHEMA,
    optional=("lower_units", "upper_units", "model"),
)
METRICS = ResultFeed(
    name="metrics",
    file_fields=("model", "mae", "rmse", "r2", "trained_at"),
    response=struct(model=TEXT, mae=DOUBLE, rmse=DOUBLE, r2=DOUBLE, status=TEXT),
    optional=("status",),
    extra_fields=("status",),
)
REPLENISHMENT = ResultFeed(
    name="replenishment", file_fields=tuple(_PLAN_SCHEMA.names), response=_PLAN_SCHEMA
)
RESULT_FEEDS = (FORECASTS, METRICS, REPLENISHMENT)

LINES_SCHEMA = struct(
    line_id=BIGINT, feed=TEXT, file_name=TEXT, line_no=INT, line_text=TEXT
)
_VERSION_SCHEMA = struct(record_id=BIGINT)

TABLE_SCHEMAS: dict[str, StructType] = {
    SALES.table: _concat_schemas(
        _VERSION_SCHEMA, SALES.fields, struct(received_at=TIMESTAMP)
    ),
    **{
        feed.table: _concat_schemas(_VERSION_SCHEMA, feed.fields)
        for feed in CONTEXT_FEEDS
    },
    "stores": struct(
        store_id=TEXT, store_name=TEXT, city=TEXT, demand_factor=DOUBLE, opened_on=DATE
    ),
    "products": struct(
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        base_units=DOUBLE,
        list_price=DOUBLE,
    ),
    "landing_lines": LINES_SCHEMA,
    "result_lines": LINES_SCHEMA,
    "model_scores": struct(
        record_id=BIGINT,
        model=TEXT,
        sale_date=DATE,
        store_id=TEXT,
        product_id=TEXT,
        category=TEXT,
        prediction=DOUBLE,
    ),
    "published_forecasts": _concat_schemas(
        struct(doc_id=BIGINT, sale_date=DATE), _FORECAST_VALUES_SCHEMA
    ),
    "api_requests": struct(
        request_id=BIGINT,
        requested_at=TIMESTAMP,
        endpoint=TEXT,
        store_id=TEXT,
        product_id=TEXT,
        category=TEXT,
        priority=TEXT,
        row_limit=INT,
    ),
}
