"""Fixed schemas of the raw export, the typed staging and the five warehouse tables.

Exports land as text so that a bad value never stops the import; every later step
uses these schemas instead of inferring one from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of a sales export, in file order. Files are read by position, so
# this order is part of the format.
RAW_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

MONEY = T.DecimalType(18, 4)
RATE = T.DecimalType(6, 4)

# Columns that typing converts, with their target types; the rest stay text.
TYPED_COLUMNS = {
    "row_id": T.IntegerType(),
    "order_date": T.DateType(),
    "ship_date": T.DateType(),
    "sales": MONEY,
    "quantity": T.IntegerType(),
    "discount": RATE,
    "profit": MONEY,
}

TYPED_SCHEMA = T.StructType(
    [T.StructField(c, TYPED_COLUMNS.get(c, T.StringType()), True) for c in RAW_COLUMNS]
)

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "segment")
PRODUCT_COLUMNS = ("product_id", "category", "sub_category", "product_name")
# The natural key of a geography member.
ADDRESS_COLUMNS = ("country", "region", "state", "city", "postal_code")

DIM_CUSTOMER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in CUSTOMER_COLUMNS]
)
DIM_PRODUCT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in PRODUCT_COLUMNS]
)
DIM_GEOGRAPHY_SCHEMA = T.StructType(
    [T.StructField("geography_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in ADDRESS_COLUMNS]
)
DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.DateType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month_number", T.IntegerType(), True),
        T.StructField("month_name", T.StringType(), True),
        T.StructField("quarter", T.IntegerType(), True),
        T.StructField("year_month", T.IntegerType(), True),
        T.StructField("start_of_month", T.DateType(), True),
    ]
)

FACT_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "product_id",
    "geography_id",
    "sales",
    "quantity",
    "discount",
    "profit",
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.IntegerType(), True),
        T.StructField("order_id", T.StringType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("ship_date", T.DateType(), True),
        T.StructField("ship_mode", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("geography_id", T.LongType(), True),
        T.StructField("sales", MONEY, True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("discount", RATE, True),
        T.StructField("profit", MONEY, True),
    ]
)

# A loaded line that an export corrected: when that export came, and the line before and after.
CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("append", T.StringType(), True),
        T.StructField("row_id", T.IntegerType(), True),
        T.StructField("old", FACT_SCHEMA, True),
        T.StructField("new", FACT_SCHEMA, True),
    ]
)

# A raw line that a load set aside, and the columns that are at fault.
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
    + [T.StructField("faulty_columns", T.ArrayType(T.StringType()), True)]
)

# Customer records with the days on which they were valid.
CUSTOMER_HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in CUSTOMER_COLUMNS]
    + [T.StructField(c, T.DateType(), True) for c in ("valid_from", "valid_to")]
)

# Returned lines, typed.
RETURNS_SCHEMA = T.StructType(
    [
        T.StructField("return_id", T.LongType(), True),
        T.StructField("row_id", T.IntegerType(), True),
        T.StructField("return_date", T.DateType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("refund", MONEY, True),
    ]
)

# Fact columns that may not be null; ship_mode is the one optional column.
FACT_REQUIRED = tuple(c for c in FACT_COLUMNS if c != "ship_mode")

# Warehouse table name -> schema, in the order a load builds them.
WAREHOUSE_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "dim_geography": DIM_GEOGRAPHY_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "fact_sales": FACT_SCHEMA,
}

# Primary key of each warehouse table.
WAREHOUSE_KEYS = {
    "dim_customer": ("customer_id",),
    "dim_product": ("product_id",),
    "dim_geography": ("geography_id",),
    "dim_date": ("date_key",),
    "fact_sales": ("row_id",),
}
