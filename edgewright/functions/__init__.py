"""Column expressions. All use only Spark built-ins, so rows never leave the JVM.

Expressions applied to many columns at once are written as SQL strings. Every Column API call is a
round trip from Python to the JVM, which adds up to seconds on wide tables.
"""
