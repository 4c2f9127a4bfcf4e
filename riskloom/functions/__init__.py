"""Row-level expressions, written as Spark SQL fragments so that they are evaluated in the JVM."""
