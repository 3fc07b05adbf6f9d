"""DataFrame-to-DataFrame steps of effort detection, shared by batch and streaming."""
