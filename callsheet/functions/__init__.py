"""Column logic as Spark SQL expressions.

Each helper takes and returns SQL expression strings, so helpers can be composed and passed to
`selectExpr`, `where` or `F.expr`, and the expressions run inside the JVM.
"""
