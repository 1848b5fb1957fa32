"""Rankings, sales and service-level metrics, and output tables for entry gates and customers."""
