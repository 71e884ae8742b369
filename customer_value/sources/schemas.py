"""Declared schemas of the raw tables.

Reading with a declared schema keeps a job from silently changing types when a
file is written by another tool, and lets Spark skip schema inference.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("line_no", IntegerType()),
    ("customer_id", LongType()),
    ("order_date", DateType()),
    ("revenue", DecimalType(18, 2)),
    ("status", StringType()),
    ("channel", StringType()),
    ("loaded_at", TimestampNTZType()),
)

PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("customer_id", LongType()),
    ("transaction_date", StringType()),
    ("revenue", DoubleType()),
    ("product_tier", StringType()),
    ("num_users", IntegerType()),
    ("support_tickets", IntegerType()),
    ("received_at", TimestampNTZType()),
)

ACCOUNT_SNAPSHOT = _schema(
    ("customer_id", LongType()),
    ("plan_type", StringType()),
    ("recency_days", IntegerType()),
    ("frequency", LongType()),
    ("monetary_value", DoubleType()),
    ("churned", BooleanType()),
    ("last_purchase_date", StringType()),
)

ACCOUNTS = _schema(
    ("customer_id", LongType()),
    ("account_name", StringType()),
    ("country", StringType()),
    ("industry", StringType()),
    ("plan_type", StringType()),
    ("signup_date", DateType()),
    ("account_manager", StringType()),
    ("updated_at", TimestampNTZType()),
)

CAMPAIGN_CONTACTS = _schema(
    ("contact_id", LongType()),
    ("customer_id", LongType()),
    ("campaign_code", StringType()),
    ("channel", StringType()),
    ("sent_at", TimestampNTZType()),
    ("opened", BooleanType()),
)

CONTACT_COSTS = _schema(
    ("cost_id", LongType()),
    ("contact_id", LongType()),
    ("amount", DecimalType(18, 2)),
    ("booked_on", DateType()),
)

BILLING_CURRENCIES = _schema(
    ("agreement_id", LongType()),
    ("customer_id", LongType()),
    ("currency", StringType()),
    ("valid_from", DateType()),
)

EXCHANGE_RATES = _schema(
    ("rate_id", LongType()),
    ("currency", StringType()),
    ("rate_date", DateType()),
    ("nok_per_unit", DoubleType()),
)

SCHEMAS = {
    "shop_orders": SHOP_ORDERS,
    "payments": PAYMENTS,
    "account_snapshot": ACCOUNT_SNAPSHOT,
    "accounts": ACCOUNTS,
    "campaign_contacts": CAMPAIGN_CONTACTS,
    "contact_costs": CONTACT_COSTS,
    "billing_currencies": BILLING_CURRENCIES,
    "exchange_rates": EXCHANGE_RATES,
}

# Tables that carry customer_id, in report order.
CUSTOMER_TABLES = ("shop_orders", "payments", "account_snapshot", "accounts", "campaign_contacts")
