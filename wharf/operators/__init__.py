"""DataFrame -> DataFrame operators; all work for batch and streaming input unless noted."""
