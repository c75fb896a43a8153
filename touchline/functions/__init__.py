"""Column expressions for JSON parsing, lenient casting, football rules and display labels."""
