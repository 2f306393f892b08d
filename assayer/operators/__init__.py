"""DataFrame-to-DataFrame transformations. Operators take no file paths and never depend on the current time."""
