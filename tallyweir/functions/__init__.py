"""Column expressions. All run in the JVM, except Unicode normalisation and p-values, which use Python UDFs."""
