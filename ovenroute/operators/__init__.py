"""Analyses implemented as DataFrame transformations.

The same parameter names are used throughout:

``lines``
    Cleaned order lines, one row per pizza. Identical rows represent separate pizzas.
``runs``
    Cleaned dispatch records, one row per order.
``ratings``, ``runners``, ``names``, ``prices``, ``recipes``, ``toppings``
    The other source tables, unmodified.
``raw_lines``, ``raw_runs``
    Order lines and dispatch records before cleaning.
"""
