"""Column expressions: behaviour codes and day ranges, word splits, JSON parsing."""
