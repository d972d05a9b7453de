"""SCD Type 2 history and point-in-time queries for products and customers."""
