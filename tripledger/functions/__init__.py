"""Column expressions that run in the JVM and are independent of ANSI mode and time zone."""
