"""vaultlens: bank performance and credit-risk analytics on Spark.

Reads a bank's customers, accounts, loans, transactions, branches and monthly statements and
computes profitability and liquidity ratios, credit-risk measures, monthly P&L series and
country and segment breakdowns as lazy DataFrame transformations.
"""

from .model import DEFAULT_PARAMS, Params, Tables
from .sources.tables import load_tables

__all__ = ["DEFAULT_PARAMS", "Params", "Tables", "load_tables"]
