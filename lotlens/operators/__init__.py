"""Relational operators: DataFrame transformations built using only Spark SQL."""
