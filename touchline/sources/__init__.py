"""Readers and writers: input tables, the warehouse, exports and the publishing target."""
