"""DataFrame -> DataFrame operators over posts, cells, windows and texts."""
