"""Apply corrections from the barcode and order change feeds."""
