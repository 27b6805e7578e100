"""Statistical models for price drivers, price decay and noise detection."""
