"""DataFrame-based graph algorithms for the artist collaboration network."""
