"""cobuy: "customers who bought this also bought" analytics on Spark.

Loads a web shop's customers, catalog, orders and order lines, cleans them
into a purchase history, scores co-purchased products by the cosine
similarity of their buyer sets, keeps each product's best N partners, and
evaluates them on a reproducible customer hold-out.  Every step is a lazy
DataFrame transformation made of Spark's built-in joins, aggregates and
windows.
"""

__version__ = "0.1.0"
