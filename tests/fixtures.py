"""Small hand-built inputs with known answers."""

from __future__ import annotations

USERS = [("u1", "TX"), ("u2", "NY"), ("u3", "OR"), ("u4", "OR"), ("u5", "NY"), ("u6", "WA")]
TRANSACTIONS = [
    ("t1", "p2", "u1", 2, 75.0),
    ("t2", "p5", "u3", 1, 20.5),
    ("t3", "p2", "u2", 6, 12.0),
    ("t4", "p2", "u1", 1, 31.0),
    ("t5", "p3", "u9", 4, 8.0),
    ("t6", "p5", "u1", 2, 64.0),
    ("t7", "p7", "u5", 3, 99.0),
    ("t8", "p5", "u5", 1, 45.0),
    ("t9", "p7", "u1", 5, 27.0),
]
PURCHASE_SCHEMA = "transaction_id string, product_id string, user_id string, quantity int, price double"
BUYER_SCHEMA = "user_id string, location string, recorded_at timestamp_ntz"


def buyers(spark, rows=None):
    import datetime

    base = datetime.datetime(2024, 1, 1)
    rows = rows if rows is not None else [(u, loc, base) for u, loc in USERS]
    return spark.createDataFrame(rows, BUYER_SCHEMA)


def purchases(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else TRANSACTIONS, PURCHASE_SCHEMA)
