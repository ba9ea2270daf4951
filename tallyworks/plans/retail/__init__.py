"""Cleaning and reporting for the customer, order, order line and product tables."""
