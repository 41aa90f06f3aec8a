"""Column expressions. All run in the JVM except the two HTML parsing UDFs in ``markup``."""
