"""Readers for product-view records, the country lookup and warehouse tables."""
