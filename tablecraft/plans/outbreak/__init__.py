"""Reports on daily epidemic statistics."""
