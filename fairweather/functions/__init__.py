"""Row-level expressions.

Each function takes and returns Spark SQL strings, for use in ``selectExpr``, ``where`` or ``F.expr``. Jobs apply them
to a dozen measures or a hundred months at a time, and a SQL string takes one JVM call, whereas a ``Column`` tree takes
several per node. All expressions are safe under ANSI mode: invalid input returns null instead of raising an error.
"""
