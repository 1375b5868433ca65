"""DataFrame-to-DataFrame operators: messages, network, degrees and beyond."""
