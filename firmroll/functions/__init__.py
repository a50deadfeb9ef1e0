"""Column expressions for registry data. All use Spark built-ins and run in the JVM."""
