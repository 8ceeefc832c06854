"""DataFrame operators: cells, windows, requests, tiles, quality and indices."""
