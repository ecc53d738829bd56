"""Models trained on order data.

Global effects need only a few dozen coefficients. Per-courier and per-customer effects grow with
the data, so they are stored in tables and joined rather than held in a coefficient vector.
"""
