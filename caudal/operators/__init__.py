"""DataFrame-to-DataFrame operators: decoding, reshaping, cleaning and analytics."""
