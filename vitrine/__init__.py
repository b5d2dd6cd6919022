"""vitrine: marketplace order analytics as Spark DataFrame operators.

Raw marketplace extracts are cleaned into typed staging tables, joined into an
order-item fact table, a customer dimension and monthly KPIs, and analysed with
profiling, cohort retention, a payment-method experiment and churn models.
Every operator is a function from DataFrames to a DataFrame; only storage and
model fitting run Spark jobs.
"""

__version__ = "0.1.0"
