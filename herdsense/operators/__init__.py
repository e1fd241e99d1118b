"""DataFrame -> DataFrame operators over samples, windows and sequences."""
