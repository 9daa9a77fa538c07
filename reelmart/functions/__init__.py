"""Column expressions: built-in Spark SQL functions composed for the catalogue.

Everything here returns a ``Column`` and stays inside the JVM, so it joins
whole-stage code generation with the rest of the plan.
"""
