"""The retail warehouse: table definitions, bronze, silver and gold loads, and downstream reports."""
