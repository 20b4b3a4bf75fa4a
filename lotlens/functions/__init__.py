"""Expressions shared by the operators. All of them run inside the JVM.

Most are SQL strings for `selectExpr`, `where` and `expr`. Jobs rebuild their query plans for every delivery and
micro-batch, and parsing a SQL expression takes a single Py4J call, whereas building a `Column` tree takes dozens.
"""
