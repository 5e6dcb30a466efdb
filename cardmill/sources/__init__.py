"""Reading and publishing file-based datasets."""
