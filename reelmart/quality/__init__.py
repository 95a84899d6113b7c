"""Data quality reports covering values dropped during cleaning, catalog match rates and key integrity."""
