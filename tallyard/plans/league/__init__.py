"""Football league analysis: attendance, standings and the relationship between them."""
