"""Jobs that read, compute and write: ingest the raw layer, build and persist the de-identified
layer, publish reports under their declared contracts, and read them back."""
