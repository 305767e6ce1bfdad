"""DataFrame-to-DataFrame transforms. Stateless transforms support both batch and streaming."""
