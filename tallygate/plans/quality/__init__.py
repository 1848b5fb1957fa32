"""Data quality checks on the exports, and the impact of their violations."""
