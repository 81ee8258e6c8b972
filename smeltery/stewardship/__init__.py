"""Data stewardship: replay quarantined lines and erase personal data from a warehouse."""
