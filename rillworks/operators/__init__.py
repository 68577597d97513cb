"""DataFrame-to-DataFrame transformations that are independent of sources and sinks."""
