"""Fleet analytics that learn from the readings history."""
