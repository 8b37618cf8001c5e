"""Jobs that write: period replaces, snapshots, dimensions, the stored mart, the refresh entry."""
