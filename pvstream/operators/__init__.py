"""DataFrame operators: decoding, windows, lateness, arrival-order scans and emission."""
