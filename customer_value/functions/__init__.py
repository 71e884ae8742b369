"""Column expressions shared by the operators; all run inside the JVM."""
from customer_value.functions.dates import days_between, parse_payment_time, shift_months

__all__ = [
    "days_between",
    "parse_payment_time",
    "shift_months",
]
