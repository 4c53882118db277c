"""A small hand-written warehouse with known answers.

Every row below is made up for the tests: four customers, three products,
five sales lines, five ledger postings (keys written as floats on purpose)
and one scoring run, over a calendar from 2024-01-01 to 2024-04-30.
"""

from __future__ import annotations

import datetime as dt

D = dt.date

CUSTOMERS = [
    (1, "Retail", "North", 600.0, D(2023, 1, 1), None, 1, 1.0),
    (2, "SME", "South", 550.0, D(2023, 6, 1), D(2024, 3, 1), 0, 1.0),
    (3, "Retail", "North", 700.0, D(2023, 12, 1), None, 1, 1.0),
    (4, "Corporate", "West", 800.0, D(2024, 1, 15), None, 1, 1.0),
]
PRODUCTS = [
    (1, "Product 1", "Subscription", 100.0, 0.5),
    (2, "Product 2", "Service", 200.0, 0.6),
    (3, "Product 3", "Loan", 400.0, 0.4),
]
TS = dt.datetime(2024, 5, 1, 12, 0, 0)
SALES = [
    (1, 20240110, 1, 1, 6, 600.0, 300.0, "Online", TS),
    (2, 20240110, 2, 2, 2, 400.0, 240.0, "Branch", TS),
    (3, 20240229, 1, 2, 2, 400.0, 240.0, "Online", TS),
    (4, 20240229, 2, 1, 2, 200.0, 100.0, "Partner", TS),
    (5, 20240305, 3, 3, 1, 0.0, 10.0, "Online", TS),
]
POSTINGS = [
    (1, 20240110.0, 4000, None, 600.0, "EUR"),
    (2, 20240131.0, 6000, 1.0, -150.0, "EUR"),
    (3, 20240131.0, 6100, 3.0, -100.0, "EUR"),
    (4, 20240331.0, 6300, 6.0, -20.0, "EUR"),
    (5, 20240430.0, 6200, 4.0, -30.0, "EUR"),
]
ACCOUNTS = [
    (4000, "Plans sold", "Revenue", "Income", "Top line"),
    (4001, "Advice sold", "Revenue", "Income", "Top line"),
    (4002, "Odds and ends", "Revenue", "Income", None),
    (5000, "Bought-in work", "COGS", "Variable", "Margin"),
    (6000, "Fairs and adverts", "OPEX", "Fixed", "Result"),
    (6100, "Workshop", "OPEX", "Fixed", "Result"),
    (6200, "Machines and lines", "OPEX", "Fixed", "Result"),
    (6300, "Front desk", "OPEX", "Fixed", None),
]
COST_CENTERS = [
    (1, "Sales", "AT", "m-07"), (2, "Marketing", "AT", "m-11"), (3, "Operations", "CZ", None),
    (4, "IT", "CZ", "m-02"), (5, "HR", "AT", "m-07"), (6, "HQ", "AT", "m-01"),
]
WEIGHTS = [(1, 3.0), (2, 1.0), (3, 4.0), (4, 2.0), (5, 0.5), (6, 1.5)]
SCORES = [(1, "2024-04-30", 0.30), (2, "2024-04-30", 0.70), (3, "2024-04-30", 0.00), (4, "2024-04-30", 1.00)]
FACTORS = [
    ("segment", "Retail", 1.1, 0.9), ("segment", "SME", 0.8, 1.05), ("segment", "Corporate", 2.0, 0.5),
    ("quarter", "1", 1.25, None), ("quarter", "2", 0.75, None), ("year", "2024", 1.5, None),
]

CAL_COLUMNS = ["date_key", "date", "day", "month", "quarter", "year", "weekday", "is_month_end"]
