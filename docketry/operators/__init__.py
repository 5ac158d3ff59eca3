"""Casework business logic, implemented as DataFrame transformations.

Operators are independent of table storage and take the current time and any random seed as
arguments. Those that balance work across partitions eagerly run a few small Spark jobs when called.
"""
