"""Row-level rules as Spark SQL expressions.

These are SQL strings because a string reaches the JVM in one Py4J call, while a ``Column`` tree
takes several per node. Caller-supplied values go through ``Column`` comparisons instead.
"""
