"""Clean the raw tables and load the customer dimension and order fact table."""
