"""Column expressions for parsing text, validating records and deriving attributes. All run in the JVM."""
