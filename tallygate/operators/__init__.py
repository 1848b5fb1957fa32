"""Generic DataFrame operators. They take column names as parameters and have no ticket-specific logic."""
