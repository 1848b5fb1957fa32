"""Jobs over the raw CSV file pairs that sales desks deliver."""
