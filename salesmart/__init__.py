"""A retail sales warehouse on Spark.

Raw sales exports are typed, loaded into a star schema (customer, product, geography
and calendar dimensions around a sales-line fact) and served as KPI views, with
constraint checks, reconciliations and insert-only refreshes. Every step is a
DataFrame function, so the same code runs on a laptop and on a cluster.
"""
