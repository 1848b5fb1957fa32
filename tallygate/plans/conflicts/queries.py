"""Entry points for shared-barcode jobs that read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tallygate.sources.tables import BARCODES, ORDERS, RESELLER_LABELS
