"""Market basket analysis: products that are ordered together."""
