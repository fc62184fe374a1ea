"""Declared input schemas, readers and the versioned table store."""
