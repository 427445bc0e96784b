"""Sales, product and customer analyses over the full history of the feeds."""
