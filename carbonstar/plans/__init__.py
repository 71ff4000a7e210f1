"""The reports. Each takes a typed Star (plus parameters) and returns a lazy DataFrame."""
