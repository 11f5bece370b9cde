"""Readers and writers for JSON deliveries, exports, versioned tables and scratch space."""
