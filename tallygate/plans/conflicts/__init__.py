"""Analysis of orders and customers linked by shared barcodes."""
