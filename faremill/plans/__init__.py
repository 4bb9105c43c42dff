"""Jobs that read stored layers, apply operators and write the results under a data root."""
