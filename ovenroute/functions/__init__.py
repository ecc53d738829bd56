"""Column expressions shared by the operators.

Each function takes column names or SQL expressions and returns a Column made of Spark built-ins.
Invalid input returns null instead of raising, and no result depends on the session time zone.
"""
