"""restock: retail demand forecasting and replenishment on Spark.

Order lines become a gap-free product-by-day sales table; rolling features and
forward targets feed per-product quantile regressions; forecasts are scored
with pinball loss, priced into missed profit, and joined to stock levels to
say what is running low and how much to order.
"""

__version__ = "0.1.0"
