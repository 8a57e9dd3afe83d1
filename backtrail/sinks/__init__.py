"""Output writers that never delete or overwrite existing files."""
