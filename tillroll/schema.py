"""Declared schema of the eight retail tables and of the logs that belong to them.

One ``TableSpec`` per table holds the column types in file order and every
declared rule: primary key, unique columns, foreign keys, required columns,
text length limits, value lists, ranges and column defaults. Readers, the
validation jobs and ``apply_defaults`` all work from these specs, so the
declared rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Declared value lists.
REGIONS = ["North", "South", "East", "West", "Central"]
CHANNELS = ["Online", "In-Store", "Phone", "Partner"]
STATUSES = ["Pending", "Processing", "Shipped", "Delivered", "Cancelled", "Returned"]
LOYALTY_TIERS = ["Bronze", "Silver", "Gold", "Platinum"]
ROLES = ["Sales Rep", "Account Manager", "Logistics", "Support", "Manager"]
PAYMENT_TYPES = ["Credit Card", "PayPal", "Bank Transfer", "Debit Card"]

# Statuses that take an order out of sales.
DEAD_STATUSES = ["Cancelled", "Returned"]

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "smallint": ShortType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def spark_type(name: str) -> DataType:
    """Spark type for a declared type name such as ``decimal(10,2)``."""
    if name.startswith("decimal"):
        precision, scale = name[len("decimal(") : -1].split(",")
        return DecimalType(int(precision), int(scale))
    return _TYPES[name]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: list[tuple[str, str]]
    primary_key: list[str]
    unique: list[str] = field(default_factory=list)
    foreign_keys: list[tuple[str, str, str]] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)
    max_length: list[tuple[str, int]] = field(default_factory=list)
    value_lists: list[tuple[str, str, list[str]]] = field(default_factory=list)
    ranges: list[tuple[str, str, float, float]] = field(default_factory=list)
    positive: list[tuple[str, str]] = field(default_factory=list)
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    @property
    def struct(self) -> StructType:
        return StructType([StructField(c, spark_type(t), True) for c, t in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t.upper()}" for c, t in self.columns)


CATEGORIES = TableSpec(
    name="categories",
    columns=[("category_id", "bigint"), ("name", "string"), ("description", "string")],
    primary_key=["category_id"],
    unique=["name"],
    not_null=["name"],
    max_length=[("name", 100)],
)

SUPPLIERS = TableSpec(
    name="suppliers",
    columns=[
        ("supplier_id", "bigint"),
        ("name", "string"),
        ("country", "string"),
        ("rating", "decimal(3,1)"),
        ("lead_time_days", "int"),
    ],
    primary_key=["supplier_id"],
    not_null=["name"],
    max_length=[("name", 150), ("country", 80)],
    ranges=[("rating_range", "rating", 1, 5)],
)

PRODUCTS = TableSpec(
    name="products",
    columns=[
        ("product_id", "bigint"),
        ("name", "string"),
        ("sku", "string"),
        ("category_id", "bigint"),
        ("supplier_id", "bigint"),
        ("unit_cost", "decimal(10,2)"),
        ("unit_price", "decimal(10,2)"),
        ("stock_qty", "int"),
        ("is_active", "smallint"),
    ],
    primary_key=["product_id"],
    unique=["sku"],
    foreign_keys=[("category_id", "categories", "category_id"), ("supplier_id", "suppliers", "supplier_id")],
    not_null=["name", "sku", "unit_cost", "unit_price"],
    max_length=[("name", 200), ("sku", 50)],
    defaults={"stock_qty": 0, "is_active": 1},
)

PRODUCT_SUPPLIER = TableSpec(
    name="product_supplier",
    columns=[
        ("product_id", "bigint"),
        ("supplier_id", "bigint"),
        ("is_primary", "smallint"),
        ("unit_cost", "decimal(10,2)"),
        ("lead_time_days", "int"),
    ],
    primary_key=["product_id", "supplier_id"],
    foreign_keys=[("product_id", "products", "product_id"), ("supplier_id", "suppliers", "supplier_id")],
    defaults={"is_primary": 0},
)

CUSTOMERS = TableSpec(
    name="customers",
    columns=[
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("region", "string"),
        ("channel", "string"),
        ("registered_at", "date"),
        ("loyalty_tier", "string"),
    ],
    primary_key=["customer_id"],
    unique=["email"],
    not_null=["first_name", "last_name", "email"],
    max_length=[
        ("first_name", 80),
        ("last_name", 80),
        ("email", 200),
        ("region", 50),
        ("channel", 50),
        ("loyalty_tier", 20),
    ],
    value_lists=[("tier_list", "loyalty_tier", LOYALTY_TIERS)],
)

EMPLOYEES = TableSpec(
    name="employees",
    columns=[
        ("employee_id", "bigint"),
        ("name", "string"),
        ("role", "string"),
        ("region", "string"),
        ("hire_date", "date"),
    ],
    primary_key=["employee_id"],
    not_null=["name"],
    max_length=[("name", 150), ("role", 80), ("region", 50)],
)

ORDER_HEADERS = TableSpec(
    name="order_headers",
    columns=[
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("employee_id", "bigint"),
        ("order_date", "date"),
        ("shipped_date", "date"),
        ("status", "string"),
        ("payment_type", "string"),
        ("discount_pct", "decimal(5,2)"),
        ("shipping_cost", "decimal(8,2)"),
        ("channel", "string"),
    ],
    primary_key=["order_id"],
    foreign_keys=[("customer_id", "customers", "customer_id"), ("employee_id", "employees", "employee_id")],
    not_null=["order_date"],
    max_length=[("status", 30), ("payment_type", 50), ("channel", 50)],
    value_lists=[("status_list", "status", STATUSES)],
    defaults={"discount_pct": 0, "shipping_cost": 0},
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    columns=[
        ("item_id", "bigint"),
        ("order_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "int"),
        ("unit_price", "decimal(10,2)"),
        ("discount_pct", "decimal(5,2)"),
        ("line_total", "decimal(12,2)"),
        ("line_cost", "decimal(12,2)"),
    ],
    primary_key=["item_id"],
    foreign_keys=[("order_id", "order_headers", "order_id"), ("product_id", "products", "product_id")],
    not_null=["quantity", "unit_price"],
    positive=[("positive_quantity", "quantity")],
    defaults={"discount_pct": 0},
)

# Parents first: the order in which tables are loaded and checked.
SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        CATEGORIES,
        SUPPLIERS,
        PRODUCTS,
        PRODUCT_SUPPLIER,
        CUSTOMERS,
        EMPLOYEES,
        ORDER_HEADERS,
        ORDER_ITEMS,
    )
}

TABLE_NAMES = list(SPECS)

# Logs grow beside the tables; they are read as they are and have no declared rules.
LOGS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        TableSpec(
            name="product_prices",
            columns=[
                ("price_id", "bigint"),
                ("product_id", "bigint"),
                ("valid_from", "date"),
                ("unit_price", "decimal(10,2)"),
                ("unit_cost", "decimal(10,2)"),
            ],
            primary_key=["price_id"],
        ),
        TableSpec(
            name="status_history",
            columns=[
                ("change_id", "bigint"),
                ("order_id", "bigint"),
                ("status", "string"),
                ("changed_at", "timestamp_ntz"),
            ],
            primary_key=["change_id"],
        ),
        TableSpec(
            name="item_returns",
            columns=[
                ("return_id", "bigint"),
                ("item_id", "bigint"),
                ("quantity", "int"),
                ("reason", "string"),
                ("returned_at", "date"),
            ],
            primary_key=["return_id"],
        ),
    )
}
