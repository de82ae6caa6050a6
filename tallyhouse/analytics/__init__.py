"""Dashboard and marketing reports that supplement the marts and take the base tables as input."""
