"""Condominium fee back office on Spark.

Loads messy building, unit, person, expense and bank-payment inputs, splits each
building's monthly expenses among its units, carries debt and late interest from
month to month on a holiday-aware calendar, applies payments to bills, and builds
the financial statement and the management reports. Every step is a function from
DataFrames to DataFrames that handles all buildings in one plan.
"""

__all__ = ["session"]
