"""DataFrame -> DataFrame transforms; row-local ones serve batch and streaming alike."""
