"""Column expressions that use only Spark's built-in functions, so they run inside the JVM.

Arguments are column names or SQL expressions. Passing an expression to Spark as a single SQL string takes
one JVM call instead of dozens, which adds up in plans that are rebuilt for every micro-batch.
"""
