"""The reconciliation pipeline: builds barcode lists, rejects and a report from the two exports."""
