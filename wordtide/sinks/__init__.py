"""Writers for text formats consumed by other tools. Existing files are never overwritten."""
