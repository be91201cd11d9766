"""DataFrame -> DataFrame transforms; each serves batch and streaming input."""
