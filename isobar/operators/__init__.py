"""DataFrame -> DataFrame transformations: decoding, dimensions, pressure analytics, audits."""
