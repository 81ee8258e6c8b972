"""Identity resolution: finding customer ids that belong to the same person."""
