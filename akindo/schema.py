"""Table specifications and the order rules.

One place declares every stored table: its Spark schema, its key, the
character limits of its bounded text columns and the columns that may never
be null. The order rules (allowed products and statuses, check order) live
here too, so that validation, storage checks and table creation agree.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The nine order columns in the order rows are checked and written.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_name",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "order_date",
    "status",
)

# Columns the feed carries besides the order: the delivering file and when it landed.
FEED_META_COLUMNS = ("file_name", "received_at")

# The text of a feed line with too many or too few cells. Only feeds read from files have this column.
MALFORMED_LINE = "malformed_line"

# Default allowed product ids and the allowed order statuses (exact, case-sensitive).
DEFAULT_PRODUCTS = ("P001", "P002", "P003", "P004", "P005")
ORDER_STATUSES = ("completed", "pending", "cancelled")

# Character limits of the stored text columns.
LENGTH_LIMITS = {
    "order_id": 20,
    "customer_id": 10,
    "customer_name": 100,
    "product_id": 10,
    "product_name": 100,
    "status": 20,
}

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    ORDER_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RAW_FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ORDER_COLUMNS]
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A stored table: schema, key columns, not-null columns and text limits."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


STAGING = TableSpec(
    "staging_orders",
    ORDER_SCHEMA,
    key=("order_id",),
    not_null=("order_id",),
    max_length=LENGTH_LIMITS,
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("customer_name", T.StringType()),
        ]
    ),
    key=("customer_id",),
    not_null=("customer_id", "customer_name"),
    max_length={"customer_id": 10, "customer_name": 100},
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("unit_price", T.IntegerType()),
        ]
    ),
    key=("product_id",),
    not_null=("product_id", "product_name", "unit_price"),
    max_length={"product_id": 10, "product_name": 100},
)

DIM_DATE = TableSpec(
    "dim_date",
    T.StructType(
        [
            T.StructField("date_id", T.DateType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("quarter", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("day", T.IntegerType()),
        ]
    ),
    key=("date_id",),
    not_null=("date_id", "year", "quarter", "month", "day"),
)

FACT_ORDERS = TableSpec(
    "fact_orders",
    T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("order_date", T.DateType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("unit_price", T.IntegerType()),
            T.StructField("amount", T.LongType()),
            T.StructField("status", T.StringType()),
        ]
    ),
    key=("order_id",),
    not_null=(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "unit_price",
        "amount",
        "status",
    ),
    max_length={"order_id": 20, "customer_id": 10, "product_id": 10, "status": 20},
)

WATERMARKS = TableSpec(
    "watermarks",
    T.StructType(
        [
            T.StructField("job_name", T.StringType()),
            T.StructField("last_loaded_at", T.DateType()),
        ]
    ),
    key=("job_name",),
    not_null=("job_name", "last_loaded_at"),
    max_length={"job_name": 100},
)

# The six warehouse tables, in the order a load writes them.
WAREHOUSE_TABLES = (STAGING, DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, FACT_ORDERS, WATERMARKS)
TABLES = {spec.name: spec for spec in WAREHOUSE_TABLES}

# The job whose high-water date the daily load reads and moves.
DEFAULT_JOB = "orders_etl"


@dataclass(frozen=True)
class OrderRules:
    """Row rules of an order line: which products are allowed, which statuses."""

    products: tuple[str, ...] = DEFAULT_PRODUCTS
    statuses: tuple[str, ...] = ORDER_STATUSES
    length_limits: dict[str, int] = field(default_factory=lambda: dict(LENGTH_LIMITS))


DEFAULT_RULES = OrderRules()
