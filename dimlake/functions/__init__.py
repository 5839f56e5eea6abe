"""Column expressions for strings, numbers and timestamps.

All use Spark built-in functions and are independent of the session time zone and ANSI mode.
"""
